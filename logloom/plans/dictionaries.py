"""Plans that read, slice, sample, update, audit and export stored dictionaries."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.domains import WordRange
from logloom.functions.draws import DEFAULT_SEED
from logloom.jobs.dictionary_export import export_dictionaries
from logloom.jobs.dictionary_sync import sync_dictionaries
from logloom.operators import dictionaries
from logloom.operators.dictionary_slices import DictionarySlices
from logloom.operators.dictionary_updates import get_latest_entries, upsert_catalog
from logloom.operators.joins import LookupTable
from logloom.operators.ordering import with_neighbors
from logloom.operators.word_pool import MAX_WORD_LENGTH
from logloom.scratch import checkpoint, new_scratch_path
from logloom.sources import manifests
from logloom.sources.dictionary_store import (
    CATALOG_ATTRIBUTES,
    CATALOG_COLUMNS,
    DictionaryStore,
    read_dictionaries,
)
from logloom.sources.tables import read_table, create_literal_df
from logloom.sources.versions import VersionStore
from logloom.sources.word_index import WordIndex
from logloom.sources.word_lists import parse_raw_lines

_log = logging.getLogger(__name__)

SHORT_WORD_LENGTH = 20
NAME_RANGES = {
    "last_name": WordRange("Lastnames", "D", "T", stride=3),
    "first_name": WordRange("Firstnames", "c", max_length=20, case_sensitive=False),
}


def _read_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.parse_entries(
        read_table(spark, data_dir, "manifest_entries", spread=True)
    )


def load_dictionary_slices(spark: SparkSession, data_dir: str) -> DictionarySlices:
    """Load the dictionary slices defined in the ``value_domains`` table."""
    domains = read_table(spark, data_dir, "value_domains")
    return DictionarySlices(domains, read_dictionaries(spark, data_dir))


def dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each dictionary."""
    return dictionaries.dictionary_sizes(read_dictionaries(spark, data_dir))


def dictionary_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its ordinal in code point order and the size of its dictionary."""
    prepared = dictionaries.prepare_dictionaries(
        read_dictionaries(spark, data_dir).words, MAX_WORD_LENGTH
    )
    return prepared.select("dict_name", "ordinal", "word", "value_count")


def dictionary_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary's short words with the previous and next word, ignoring case."""
    words = read_dictionaries(spark, data_dir).words
    prepared = dictionaries.prepare_dictionaries(
        words, SHORT_WORD_LENGTH, case_sensitive=False
    )
    numbered = prepared.select("dict_name", "ordinal", "word")
    return with_neighbors(numbered, "word", "ordinal", by=["dict_name"])


def dictionary_slice(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Return each domain's words, writing invalid domains and the reasons to ``rejects_path``."""
    rejects_path = rejects_path or new_scratch_path(spark, "invalid-domains")
    slices = load_dictionary_slices(spark, data_dir)
    slices.invalid_domains().write.json(rejects_path)
    _log.info("Invalid dictionary domains are listed in %s", rejects_path)
    return slices.entries


def dictionary_slice_preview(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Return the size and the first ``length`` values of each dictionary domain."""
    return load_dictionary_slices(spark, data_dir).preview(length)


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the word at each requested index of a dictionary domain."""
    requests = read_table(spark, data_dir, "domain_requests")
    return load_dictionary_slices(spark, data_dir).look_up(requests).drop("domain_id")


def _build_word_index(
    spark: SparkSession, data_dir: str, output: str | None
) -> WordIndex:
    store = DictionaryStore(spark, output or new_scratch_path(spark, "dictionaries"))
    if store.read().catalog.isEmpty():
        store.load(read_dictionaries(spark, data_dir))
    return WordIndex(spark, store)


def dictionary_range_positions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranges: Mapping[str, WordRange] = NAME_RANGES,
) -> DataFrame:
    """Store and return the word ordinals of ``ranges``, so that sampling needs no sort."""
    indexed_words = (
        _build_word_index(spark, data_dir, output)
        .open([], MAX_WORD_LENGTH, ranges.values())
        .words
    )
    label_rows = ((label, str(word_range)) for label, word_range in ranges.items())
    labels = create_literal_df(spark, label_rows, "range_name string, dict_name string")
    return indexed_words.join(labels, "dict_name").select(
        "range_name", "ordinal", "word"
    )


def dictionary_position_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the word at each requested ordinal of a full dictionary, using a stored index.

    The store is populated only when empty, so later calls on the same store skip the sort.
    """
    domains = read_table(spark, data_dir, "value_domains").filter(
        F.col("kind") == "dictionary"
    )
    name_lookup = LookupTable(domains.select("domain_id", "dict_name"), ["domain_id"])
    requests = name_lookup.attach(
        read_table(spark, data_dir, "domain_requests"), "inner"
    ).select("request_id", "dict_name", F.col("value_index").alias("ordinal"))
    return _build_word_index(spark, data_dir, output).look_up(requests, MAX_WORD_LENGTH)


def dictionary_draw_job(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a random word for each request to a dictionary domain."""
    return load_dictionary_slices(spark, data_dir).draw(
        read_table(spark, data_dir, "domain_requests"), seed
    )


def dictionary_sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary's short words, escaped for use in SQL literals."""
    return dictionaries.build_sql_literals(
        read_dictionaries(spark, data_dir), SHORT_WORD_LENGTH
    )


def manifest_scan(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Parse all manifest entries into typed columns and quarantine the raw text of invalid ones."""
    entries = checkpoint(_read_manifest_entries(spark, data_dir))
    manifests.invalid_entries(entries).write.parquet(
        quarantine_path or new_scratch_path(spark, "quarantine")
    )
    return entries.select(
        *("entry_id", "valid", "dict_name", "num_values"),
        *("code", "vtype", "min_value", "max_value", "tag"),
        manifests.case_sensitive(F.col("case_flag")).alias("case_sensitive"),
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dictionary's actual size and range with its latest manifest entry."""
    latest = get_latest_entries(_read_manifest_entries(spark, data_dir))
    return dictionaries.audit_declarations(read_dictionaries(spark, data_dir), latest)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert manifest entries into the catalog, committing a version on first run or on change."""
    versions = VersionStore(spark, output or new_scratch_path(spark, "catalog"))
    if versions.committed():
        catalog = versions.latest("catalog")
    else:
        catalog = read_table(spark, data_dir, "dictionary_catalog")
    changes = checkpoint(get_latest_entries(_read_manifest_entries(spark, data_dir)))
    merged = checkpoint(upsert_catalog(catalog, changes))
    updated_catalog = merged.select(CATALOG_COLUMNS)
    if not (versions.committed() and updated_catalog.subtract(catalog).isEmpty()):
        versions.commit(versions.upcoming(), catalog=updated_catalog)
    return merged.select("dict_name", "dict_id", *CATALOG_ATTRIBUTES, "change_kind")


def words_refresh_by_content(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload dictionaries whose word lists changed, flagging changes a count check would miss."""
    store = DictionaryStore(spark, output or new_scratch_path(spark, "dictionaries"))
    store.load(read_dictionaries(spark, data_dir))
    word_list_lines = read_table(spark, data_dir, "word_list_lines")
    report = sync_dictionaries(
        store,
        _read_manifest_entries(spark, data_dir),
        parse_raw_lines(word_list_lines),
        word_list_lines.select("dict_name").distinct(),
        by_content=True,
    )
    same_count = F.col("stored_count") == F.col("list_count")
    return report.changes.withColumn("missed_by_count", F.col("reloaded") & same_count)


def dictionary_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dictionaries as word lists and a manifest, and read the manifest back."""
    output = output or new_scratch_path(spark, "export")
    manifest_path = export_dictionaries(read_dictionaries(spark, data_dir), output)
    return manifests.read_manifest(spark, manifest_path).select(
        "dict_name", *CATALOG_ATTRIBUTES, "num_values", "min_value", "max_value"
    )
