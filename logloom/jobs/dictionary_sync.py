"""Sync a dictionary store from manifests and word lists."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.dictionaries import count_word_copies
from logloom.operators.dictionary_updates import (
    compare_content,
    compare_counts,
    get_latest_entries,
    upsert_catalog,
)
from logloom.operators.joins import LookupTable
from logloom.scratch import checkpoint
from logloom.sources.dictionary_store import CATALOG_COLUMNS, DictionaryStore
from logloom.sources.manifests import invalid_entries, read_manifest
from logloom.sources.word_lists import read_word_list_names, read_word_lists

_log = logging.getLogger(__name__)

# Default catalog attributes for dictionaries without a manifest entry.
_PLAIN_ATTRIBUTES = {"code": "", "tag": "", "vtype": "String", "case_flag": "true"}


class SyncReport(NamedTuple):
    """Sync results: per-list comparisons, missing word lists and invalid manifest entries."""

    changes: DataFrame
    missing_lists: DataFrame
    invalid_entries: DataFrame

    def save(self, path: str) -> None:
        """Write each DataFrame as a Parquet table named after its field."""
        for name, df in self._asdict().items():
            df.write.parquet(f"{path}/{name}")


def sync_dictionaries(
    store: DictionaryStore,
    entries: DataFrame,
    source_words: DataFrame,
    source_names: DataFrame,
    *,
    by_content: bool = False,
) -> SyncReport:
    """Upsert the catalog from manifest entries, and reload the words of changed dictionaries.

    ``source_names`` identifies the incoming word lists, including empty ones. A dictionary with a
    valid entry and a list is reloaded if its word count differs or, with ``by_content``, if any
    word differs. Changes are committed atomically, and nothing is written if there are none.
    """
    stored = store.read()
    entries = checkpoint(entries)
    latest_entries = checkpoint(get_latest_entries(entries))
    names = latest_entries.select("dict_name")
    compare = compare_content if by_content else compare_counts
    report = SyncReport(
        checkpoint(
            compare(
                stored.words,
                source_words,
                names.join(source_names, "dict_name", "semi"),
            )
        ),
        names.join(source_names, "dict_name", "left_anti"),
        invalid_entries(entries),
    )
    if missing_count := report.missing_lists.count():
        _log.warning("%d dictionaries of the manifest have no word list", missing_count)

    catalog = checkpoint(
        upsert_catalog(stored.catalog, latest_entries).select(*CATALOG_COLUMNS)
    )
    to_reload = report.changes.filter("reloaded")
    if not (to_reload.isEmpty() and catalog.subtract(stored.catalog).isEmpty()):
        store.update(catalog, to_reload, source_words)
    return report


def sync_from_folder(
    store: DictionaryStore,
    entries: DataFrame,
    lists_dir: str,
    *,
    by_content: bool = False,
) -> SyncReport:
    """Run ``sync_dictionaries`` on the ``NAME.txt`` files in a directory."""
    spark = entries.sparkSession
    words = read_word_lists(spark, lists_dir)
    names = read_word_list_names(spark, lists_dir)
    return sync_dictionaries(store, entries, words, names, by_content=by_content)


def synced_words(store: DictionaryStore, report: SyncReport) -> DataFrame:
    """Return the store's distinct words with their ``copies`` count and ``reloaded`` flag."""
    reload_flags = LookupTable(
        report.changes.select("dict_name", "reloaded"), ["dict_name"]
    )
    return reload_flags.attach(count_word_copies(store.read().words)).fillna(False)


def upsert_dictionaries(
    store: DictionaryStore, names: DataFrame, words: DataFrame
) -> None:
    """Overwrite the named dictionaries with ``words``, creating any that do not exist.

    New dictionaries take their catalog attributes from ``names``, defaulting missing columns.
    """
    catalog = store.read().catalog
    defaults = {
        name: F.lit(value)
        for name, value in _PLAIN_ATTRIBUTES.items()
        if name not in names.columns
    }
    new_entries = names.join(catalog, "dict_name", "left_anti").withColumns(defaults)
    store.update(upsert_catalog(catalog, new_entries), names, words)


def load_word_lists(
    spark: SparkSession, store: DictionaryStore, lists_dir: str
) -> None:
    """Load every ``NAME.txt`` file in a directory, with or without a manifest."""
    upsert_dictionaries(
        store, read_word_list_names(spark, lists_dir), read_word_lists(spark, lists_dir)
    )


def load_current_words(
    spark: SparkSession,
    store: DictionaryStore,
    lists_dir: str | None,
    manifest: str | None = None,
) -> DataFrame:
    """Update the store from ``lists_dir`` and return the words for a run to sample from.

    With a ``manifest``, only declared lists whose size has changed are loaded; otherwise all are.
    """
    if manifest:
        sync_from_folder(store, read_manifest(spark, manifest), lists_dir)
    elif lists_dir:
        load_word_lists(spark, store, lists_dir)
    return store.read().words
