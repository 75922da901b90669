"""An index of each word's ordinal in its dictionary or range, persisted in the dictionary store.

Sampling a word requires its ordinal, and assigning ordinals requires sorting the whole dictionary.
The index caches the result across runs until the dictionary's words are reloaded.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.domains import WordRange
from logloom.operators.dictionary_slices import select_range_words
from logloom.operators.joins import LookupTable, estimate_row_bytes
from logloom.operators.ordering import number_rows
from logloom.scratch import store_table
from logloom.sources.dictionary_store import DictionaryStore
from logloom.sources.filesystem import Folder
from logloom.sources.tables import create_literal_df

_SCHEMA = "dict_name string, word string, ordinal bigint"


class DictionarySize(NamedTuple):
    """A dictionary's word count and estimated size in bytes, including ordinals."""

    word_count: int
    size: int


class IndexedWords(NamedTuple):
    """Rows of ``dict_name, word, ordinal`` and the size of each dictionary present in them."""

    words: DataFrame
    sizes: dict[str, DictionarySize]


def filter_words(words: DataFrame, names: Iterable[str], max_length: int) -> DataFrame:
    """Return ``dict_name, word`` for words up to ``max_length`` in the given dictionaries."""
    predicate = F.col("dict_name").isin(list(names)) & (F.length("word") <= max_length)
    return words.filter(predicate).select("dict_name", "word")


def measure_dictionaries(words: DataFrame) -> dict[str, DictionarySize]:
    entry_bytes = estimate_row_bytes(words.select(F.lit(0).alias("position"), "word"))
    size_rows = (
        words.groupBy("dict_name").agg(F.count("*"), F.sum(entry_bytes)).collect()
    )
    return {name: DictionarySize(*stats) for name, *stats in size_rows}


def _assign_ordinals(
    words: DataFrame,
    names: Collection[str],
    max_length: int,
    ranges: Collection[WordRange],
) -> DataFrame:
    """Assign ordinals in code point order for full dictionaries, and in each range's own order."""
    dfs = [select_range_words(words, ranges)] if ranges else []
    if names or not ranges:
        filtered_df = filter_words(words, names, max_length)
        dfs.append(number_rows(filtered_df, ["word"], "ordinal", by=["dict_name"]))
    return reduce(DataFrame.unionByName, dfs)


def index_words(
    words: DataFrame | WordIndex,
    names: Collection[str],
    max_length: int,
    ranges: Collection[WordRange],
) -> IndexedWords:
    """Return ordinals for the given dictionaries and ranges, from an index or by sorting."""
    if isinstance(words, WordIndex):
        return words.open(names, max_length, ranges)
    indexed_df = _assign_ordinals(words, names, max_length, ranges)
    return IndexedWords(indexed_df, measure_dictionaries(indexed_df))


class WordIndex:
    """A sorted index of a store's dictionaries and ranges, usable wherever words are sampled.

    Each is sorted on first use. Its table has a unique name and becomes visible only once a
    pointer file references it, so interrupted builds are safe and readers need no lock.
    """

    def __init__(self, spark: SparkSession, store: DictionaryStore):
        self._spark = spark
        self.store = store
        self._folder = Folder(spark, f"{store.path}/positions")

    def open(
        self, names: Iterable[str], max_length: int, ranges: Collection[WordRange] = ()
    ) -> IndexedWords:
        """Load indexed words of at most ``max_length`` characters. Unknown names yield no rows.

        Each range uses its own length limit and is returned with ``dict_name`` ``str(range)``.
        """
        full_dicts = {name: (name, max_length) for name in names}
        sources = full_dicts | {str(r): (r.dictionary, r.max_length) for r in ranges}
        versions = self.store.word_versions(source for source, _ in sources.values())
        pointers = {
            name: f"{sha256(name.encode()).hexdigest()}-{versions[source]}-{length}.json"
            for name, (source, length) in sources.items()
            if source in versions
        }
        if missing := {
            name: file
            for name, file in pointers.items()
            if not self._folder.exists(file)
        }:
            new_ranges = [r for r in ranges if str(r) in missing]
            words = self.store.words_in(versions)
            self._build(
                _assign_ordinals(
                    words, full_dicts.keys() & missing, max_length, new_ranges
                ),
                missing,
            )
        sizes, names_by_table = {}, defaultdict(list)
        for name, file in pointers.items():
            metadata = json.loads(self._folder.read_text(file))
            if metadata["word_count"]:
                names_by_table[metadata.pop("table")].append(name)
                sizes[name] = DictionarySize(**metadata)
        read_parquet = self._spark.read.schema(_SCHEMA).parquet
        dfs = (
            read_parquet(f"{self._folder.path}/{table}").filter(
                F.col("dict_name").isin(dict_names)
            )
            for table, dict_names in names_by_table.items()
        )
        empty_df = create_literal_df(self._spark, [], _SCHEMA)
        return IndexedWords(reduce(DataFrame.union, dfs, empty_df), sizes)

    def _build(self, indexed_df: DataFrame, pointers: dict[str, str]) -> None:
        table = f"words-{uuid.uuid4().hex}"
        sizes = measure_dictionaries(
            store_table(indexed_df, f"{self._folder.path}/{table}")
        )
        for name, file in pointers.items():
            metadata = {
                "table": table,
                **sizes.get(name, DictionarySize(0, 0))._asdict(),
            }
            if not self._folder.exists(file):
                self._folder.write_text(f"{table}/_{file}", json.dumps(metadata))
                self._folder.rename(f"{table}/_{file}", file)

    def look_up(self, requests: DataFrame, max_length: int) -> DataFrame:
        """Add the ``word`` for each row's ``dict_name`` and ``ordinal``, or null if unmatched."""
        requested_df = requests.select("dict_name").distinct()
        matched_df = (
            self.store.read()
            .catalog.join(requested_df, "dict_name", "semi")
            .select("dict_name")
        )
        words = self.open((name for (name,) in matched_df.collect()), max_length).words
        return LookupTable(words, ["dict_name", "ordinal"]).attach(requests)
