"""Sample dictionary words and add them to the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.draws import one_of, derive_seed, uniform_index
from logloom.operators.joins import row_salt
from logloom.operators.ordering import number_rows
from logloom.scratch import checkpoint
from logloom.session import get_broadcast_threshold, get_task_count
from logloom.sources.word_index import (
    IndexedWords,
    WordIndex,
    measure_dictionaries,
    filter_words,
)
from logloom.sources.word_pages import WordPages

MAX_WORD_LENGTH = 200
# Random access is only fast while all pages fit in a node's file system cache.
_MAX_PAGED_BYTES = 1 << 30

# Either ``dict_name, word`` rows that still need sorting, or an index with precomputed positions.
Words = DataFrame | WordIndex


class WordLookup(NamedTuple):
    """A word to look up: its position in the pool and the dictionaries that may contain it."""

    position: Column
    dictionaries: frozenset[str]


def _assign_position_ranges(word_counts: Mapping[str, int]) -> dict[str, range]:
    """Assign each dictionary a contiguous range of positions, in name order."""
    names = sorted(word_counts)
    ends = accumulate(word_counts[name] for name in names)
    return {name: range(end - word_counts[name], end) for name, end in zip(names, ends)}


def _look_up_by_key(key: Column, mapping: Mapping[str, int]) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return lookup_map.cast("map<string,bigint>")[key]


def _select_smallest_within_budget(
    sizes: Mapping[str, int], budget_bytes: int
) -> set[str]:
    """Select dictionaries, smallest first, while their total size fits in ``budget_bytes``."""
    names = sorted(sizes, key=sizes.get)
    running_totals = accumulate(sizes[name] for name in names)
    return {name for name, total in zip(names, running_totals) if total <= budget_bytes}


class WordPool:
    """Words from a set of named dictionaries, indexed by global position.

    The lookup strategy depends on dictionary size. Dictionaries that together fit the broadcast
    threshold are broadcast, and larger ones are read from ``WordPages``. If the pool is too large
    for paging or broadcasting is disabled, those lookups fall back to a single shuffle join.
    """

    def __init__(
        self,
        words: Words | IndexedWords,
        names: Iterable[str],
        max_length: int = MAX_WORD_LENGTH,
    ):
        if isinstance(words, IndexedWords):
            words, sizes = words
        elif isinstance(words, WordIndex):
            words, sizes = words.open(names, max_length)
        else:
            words = filter_words(words, names, max_length)
            sizes = measure_dictionaries(words)
        self._spans = _assign_position_ranges(
            {name: stats.word_count for name, stats in sizes.items()}
        )
        threshold = get_broadcast_threshold(words.sparkSession)
        self.broadcast_names = _select_smallest_within_budget(
            {name: sizes[name].size for name in sizes}, threshold
        )
        self.words = self._with_positions(words)
        self._fits_pages = (
            threshold >= 0 and sum(s.size for s in sizes.values()) <= _MAX_PAGED_BYTES
        )

    @property
    def keeps_order(self) -> bool:
        """Whether ``attach`` preserves the input row order."""
        return self._fits_pages or self._spans.keys() <= self.broadcast_names

    @cached_property
    def _pages(self) -> WordPages:
        return WordPages(self.words)

    def _with_positions(self, words: DataFrame) -> DataFrame:
        starts = {name: span.start for name, span in self._spans.items()}
        start = _look_up_by_key(F.col("dict_name"), starts)
        if "ordinal" in words.columns:
            return words.select(
                "dict_name", "word", (start + F.col("ordinal")).alias("position")
            )
        if not self._spans or self._spans.keys() - self.broadcast_names:
            return number_rows(words, ["dict_name", "word"], "position")
        # Every dictionary is small enough to broadcast, so each can be sorted in a single task.
        ordinal = (
            F.row_number().over(Window.partitionBy("dict_name").orderBy("word")) - 1
        )
        return checkpoint(words.withColumn("position", start + ordinal))

    def size(self, name: str) -> int:
        """Return a dictionary's word count, including duplicates, or 0 if it is unknown."""
        return len(self._spans.get(name, ()))

    def at(self, name: str, ordinal: Column) -> WordLookup:
        """Look up the word at a 0-based ``ordinal`` in code point order; null if out of range."""
        span = self._spans.get(name, range(0))
        position = F.when(ordinal.between(0, len(span) - 1), ordinal + span.start)
        return WordLookup(position, frozenset({name} & self._spans.keys()))

    def draw(self, names: Sequence[str], seed: Column) -> WordLookup:
        """Sample a word from a randomly chosen dictionary; null if that dictionary is empty."""
        spans = [self._spans.get(name) for name in names]
        positions = [
            (
                uniform_index(seed, len(span)) + span.start
                if span
                else F.lit(None).cast("bigint")
            )
            for span in spans
        ]
        if len(positions) > 1:
            positions = [one_of(derive_seed(seed, "dictionary"), F.array(*positions))]
        return WordLookup(positions[0], frozenset(names & self._spans.keys()))

    def draw_by(
        self, key: Column, names_by_key: Mapping[str, str], seed: Column
    ) -> WordLookup:
        """Sample a word from the dictionary that ``names_by_key`` maps each row's ``key`` to."""
        spans = {
            k: self._spans[name]
            for k, name in names_by_key.items()
            if name in self._spans
        }
        start = _look_up_by_key(key, {k: span.start for k, span in spans.items()})
        size = _look_up_by_key(key, {k: len(span) for k, span in spans.items()})
        return WordLookup(
            start + uniform_index(seed, size), frozenset(map(names_by_key.get, spans))
        )

    def _is_far(self, position: Column) -> Column:
        """Check whether a position belongs to a dictionary that is too large to broadcast."""
        large_spans = (
            span
            for name, span in self._spans.items()
            if name not in self.broadcast_names
        )
        range_checks = (
            position.between(span.start, span.stop - 1) for span in large_spans
        )
        return position.isNotNull() & reduce(or_, range_checks, F.lit(False))

    @cached_property
    def _near_words(self) -> DataFrame:
        broadcast_words = self.words.filter(
            F.col("dict_name").isin(sorted(self.broadcast_names))
        )
        return F.broadcast(broadcast_words.select("position", "word"))

    def _with_near_word(
        self, rows: DataFrame, position: Column, column: str
    ) -> DataFrame:
        """Add the word as ``column`` by broadcast join, filling only nulls if the column exists."""
        if column in rows.columns:
            joined = self._with_near_word(rows, position, "_near_word")
            return joined.withColumn(column, F.coalesce(column, "_near_word")).drop(
                "_near_word"
            )
        broadcast_words = self._near_words.toDF("_near", column)
        return rows.join(broadcast_words, position == F.col("_near"), "left").drop(
            "_near"
        )

    def _with_far_word(self, lookups: DataFrame, num_partitions: int) -> DataFrame:
        """Add the ``_word`` at each ``_position`` in a non-broadcast dictionary by shuffle join.

        Lookups are spread uniformly over such a dictionary, so there are no hot keys. Other rows
        get a salted negative join key that never matches. If ``num_partitions`` exceeds the
        session's task count, the join uses that many partitions to keep per-task sorts bounded.
        """
        position = F.col("_position")
        salted_key = -1 - F.shiftrightunsigned(row_salt(lookups), 1)
        join_key = F.when(self._is_far(position), position).otherwise(salted_key)
        words = (
            self.words.select("position", "word").toDF("_far", "_word").hint("merge")
        )
        keyed = lookups.withColumn("_far", join_key)
        if num_partitions > get_task_count(lookups.sparkSession):
            keyed = keyed.repartition(num_partitions, "_far")
            words = words.repartition(num_partitions, "_far")
        return keyed.join(words, "_far", "left").drop("_far")

    def attach(self, rows: DataFrame, lookups: Mapping[str, WordLookup]) -> DataFrame:
        """Add one word column per lookup.

        Every row ends up in its original partition. Unless ``keeps_order`` is true, the full row
        is shuffled with each non-broadcast lookup, so keep the input narrow.
        """
        non_broadcast = {
            column: lookup.position
            for column, lookup in lookups.items()
            if not lookup.dictionaries <= self.broadcast_names
        }
        if non_broadcast and self._fits_pages:
            rows = rows.withColumns(
                {name: self._pages.word_at(pos) for name, pos in non_broadcast.items()}
            )
            lookups = {
                column: lookup
                for column, lookup in lookups.items()
                if column not in non_broadcast
            }
        elif non_broadcast:
            rows = self._attach_by_shuffle(rows, non_broadcast)
        for column, lookup in lookups.items():
            if (
                column not in non_broadcast
                or lookup.dictionaries & self.broadcast_names
            ):
                rows = self._with_near_word(rows, lookup.position, column)
        return rows

    def _attach_by_shuffle(
        self, rows: DataFrame, positions: Mapping[str, Column]
    ) -> DataFrame:
        """Explode to one row per lookup, join the words, then pivot in the original partitions."""
        lookups = rows.withColumn("_home", F.spark_partition_id()).select(
            "*", F.posexplode(F.array(*positions.values())).alias("_pick", "_position")
        )
        pivot_exprs = (
            F.max(F.when(F.col("_pick") == lookup_index, F.col("_word"))).alias(column)
            for lookup_index, column in enumerate(positions)
        )
        num_partitions = max(rows.rdd.getNumPartitions(), 1)
        return (
            self._with_far_word(lookups, num_partitions)
            .repartitionById(num_partitions, "_home")
            .groupBy("_home", *rows.columns)
            .agg(F.count_if(F.col("_pick") == 0).alias("_copies"), *pivot_exprs)
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies")))
            .drop("_home", "_copies")
        )

    def attach_many(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        num_partitions: int,
        positions: Column,
        name: str,
    ) -> DataFrame:
        """Add a column with a word at each index where the ``positions`` array is non-null.

        ``keys`` must uniquely identify a row, and the first key is its partition ID, less than
        ``num_partitions``. Paged lookups preserve partitioning and row order. Otherwise, rows end
        up in their original partition, sorted by ``keys``.
        """
        if self._fits_pages:
            return rows.withColumn(name, self._pages.words_at(positions))
        indexed = F.transform(
            positions, lambda pos, i: F.struct(i.alias("_pick"), pos.alias("at"))
        )
        with_lookups = rows.withColumn(
            "_picks", F.filter(indexed, lambda lookup: lookup["at"].isNotNull())
        )
        # Carry the non-key columns only once per row, on an extra lookup that matches no word.
        payload = F.when(F.isnull("_pick"), F.struct(*rows.drop(*keys).columns)).alias(
            "_rest"
        )
        lookups = with_lookups.select(
            "*",
            F.inline(F.array_append("_picks", F.lit(None))).alias("_pick", "_position"),
        ).select(*keys, "_pick", "_position", payload)
        if self._spans.keys() - self.broadcast_names:
            lookups = self._with_far_word(lookups, num_partitions).repartitionById(
                num_partitions, keys[0]
            )
        entry = F.when(F.isnotnull("_pick"), F.struct("_pick", "_word"))
        return (
            self._with_near_word(lookups, F.col("_position"), "_word")
            .groupBy(*keys)
            .agg(
                F.any_value("_rest", True).alias("_rest"),
                F.collect_list(entry).alias(name),
            )
            .select(*keys, "_rest.*", F.map_from_entries(name).alias(name))
            .sortWithinPartitions(*keys)
        )
