"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Uses prefix filtering: with n-grams sorted rarest first, the prefixes of two similar sets must
overlap. Texts are joined on those prefixes, and each candidate pair must pass the length,
positional and suffix filters before its overlap is computed. See Xiao et al., "Efficient
similarity joins for near duplicate detection".

Text is tokenized on ASCII whitespace, and A to Z are lowercased. A text with fewer than n words
yields one n-gram; a null text or one without words yields none and never matches. N-grams are
56-bit hashes, so the probability that a collision affects the overlap of two 1,000-word texts is
below one in 10**10.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import ceil_divide
from logloom.llm.documents import document_id, document_text
from logloom.llm.shingle_sets import build_ranked_shingle_sets
from logloom.llm.simhash import build_spanning_edges
from logloom.llm.tasks import Columns, map_batches, map_groups
from logloom.operators.components import connected_components
from logloom.operators.joins import LookupTable
from logloom.scratch import Workspace, limit_partitions, materialize, workspace
from logloom.session import session_setting

_SUFFIX_PARTS = 8
_GROUP_COLUMNS = ["doc_id", "n_shingles", "component_id"]
_TEXT_WRITE_OPTIONS = {"parquet.block.size": str(8 << 20)}


@dataclass(frozen=True)
class JaccardRule:
    """Join settings: n-gram length (``shingle_words``) and minimum Jaccard ``similarity``.

    Texts that share an n-gram are paired in tiles of ``tile_texts`` per side, which spreads a
    frequent n-gram across many tasks. The number of pairs in a tile also caps the number of edges
    a task holds at once. Neither limit affects the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    tile_texts: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_texts) < 1 or not 0 < self._exact <= 1:
            raise ValueError(
                f"Sizes must be positive and the similarity within (0, 1]: {self}"
            )

    @property
    def _exact(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator()

    def least_partner(self, size: Column) -> Column:
        """Return the minimum number of n-grams a set of this size shares with any match."""
        return ceil_divide(size * self._exact.numerator, self._exact.denominator)

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap two sets of these sizes need to reach the threshold."""
        ratio = self._exact / (1 + self._exact)
        return ceil_divide((size + other_size) * ratio.numerator, ratio.denominator)


class SimilarTexts(NamedTuple):
    """All similar pairs of distinct texts, keyed by SHA-256, and the document-to-text mapping.

    ``links`` has ``text_id, other_text_id, similarity``; ``members`` has ``doc_id, text_id``.
    """

    links: DataFrame
    members: DataFrame


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    return int((first.searchsorted(second, "right") - first.searchsorted(second)).sum())


def suffix_bound(first: np.ndarray, second: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets by splitting them at pivots."""
    if not len(second):
        return 0
    splits = [len(second) * part // _SUFFIX_PARTS for part in range(_SUFFIX_PARTS + 1)]
    positions = [*first.searchsorted(second[splits[:-1]]).tolist(), len(first)]
    return sum(
        min(b - a, d - c)
        for (a, b), (c, d) in zip(pairwise(splits), pairwise(positions))
    )


def _verified_overlap(
    first: np.ndarray, second: np.ndarray, join_ngram: int, needed: int
) -> int:
    """Return the overlap of two sets, or 0 if suffixes after ``join_ngram`` rule out a match."""
    i = first.searchsorted(join_ngram, "right")
    j = second.searchsorted(join_ngram, "right")
    prefix_overlap = _intersection_size(first[:i], second[:j])
    if prefix_overlap + suffix_bound(first[i:], second[j:]) < needed:
        return 0
    return prefix_overlap + _intersection_size(first[i:], second[j:])


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sets = (
            (row.values.to_numpy() for row in batch[name])
            for name in ("shared", "partner")
        )
        min_overlaps = batch["needed"].to_numpy()
        overlaps = np.fromiter(
            map(_verified_overlap, *sets, batch["gram"].to_numpy(), min_overlaps), int
        )
        matches = np.flatnonzero(overlaps >= min_overlaps)
        yield batch["text_no"].take(matches), batch["other_no"].take(matches), overlaps[
            matches
        ]


def _contract_edges(links: pa.Table) -> Iterator[Columns]:
    yield build_spanning_edges(
        links["text_no"].to_numpy(), links["other_no"].to_numpy()
    )


def _text_id() -> Column:
    return F.unhex(F.sha2(document_text(), 256)).alias("text_id")


@contextmanager
def _small_batch_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a workspace with small Arrow and Parquet batch sizes.

    Rows hold entire texts and shingle sets, so the default sizes would exhaust executor memory.
    """
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
        session_setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "512"),
        workspace(spark) as scratch,
    ):
        yield scratch


class _PrefixIndex:
    """Deduplicated texts, their shingle sets, and an inverted index of their prefix n-grams."""

    def __init__(self, docs: DataFrame, rule: JaccardRule, scratch: Workspace):
        self._rule, self._work = rule, scratch
        distinct_texts = docs.groupBy(document_text()).agg(
            F.min(document_id()).alias("first_id")
        )
        text_no = F.monotonically_increasing_id().alias("text_no")
        with_ids = distinct_texts.select("*", _text_id(), text_no)
        texts = scratch.table(with_ids, _TEXT_WRITE_OPTIONS)
        self.texts = texts.drop("text")
        self._text_count = texts.count()

        # N-grams unique to one text sort first. A prefix made up only of those cannot match.
        prefix_length = F.size("shared") - rule.least_partner(F.col("size")) + 1
        sets = build_ranked_shingle_sets(texts, rule.shingle_words, scratch)
        sorted_shared = F.when(prefix_length > 0, F.sort_array("shared"))
        self.sets = scratch.table(
            sets.withColumn("shared", sorted_shared), _TEXT_WRITE_OPTIONS
        )
        eligible_sets = self.sets.filter(F.isnotnull("shared") & (F.col("size") > 0))
        self._shared = LookupTable(
            eligible_sets.select("text_no", "shared"), ["text_no"]
        )
        prefix = F.slice("shared", 1, prefix_length.cast("int"))
        exploded = eligible_sets.select(
            "*",
            F.size("shared").alias("rest"),
            F.posexplode(prefix).alias("at", "gram"),
        )
        entry = F.struct("text_no", "size", (F.col("rest") - F.col("at")).alias("rest"))
        self.postings = exploded.select("gram", entry.alias("entry"))

    def stored(self, df: DataFrame) -> DataFrame:
        return self._work.table(limit_partitions(df, self._text_count))

    def candidates(self, pairs: DataFrame) -> DataFrame:
        """Filter ``gram, entry, other`` pairs by length and position, then deduplicate them."""
        text_nos, sizes, remaining = (
            (F.col(f"entry.{name}"), F.col(f"other.{name}"))
            for name in ("text_no", "size", "rest")
        )
        min_overlap = self._rule.least_overlap(*sizes)
        passes_length = F.least(*sizes) >= self._rule.least_partner(F.greatest(*sizes))
        passes_position = F.least(*remaining) >= min_overlap
        return (
            pairs.filter((text_nos[0] != text_nos[1]) & passes_length & passes_position)
            .groupBy(
                F.least(*text_nos).alias("text_no"),
                F.greatest(*text_nos).alias("other_no"),
            )
            .agg(F.max("gram").alias("gram"), F.max(min_overlap).alias("needed"))
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Verify materialized candidates and return ``text_no, other_no, overlap`` for matches."""
        renames = {"text_no": "other_no", "other_no": "text_no", "shared": "partner"}
        one_side = self._shared.attach(candidates, "inner")
        both_sides = self._shared.attach(
            one_side.toDF(*(renames.get(c, c) for c in one_side.columns)), "inner"
        )
        return map_batches(
            both_sides,
            _verify_candidates,
            "text_no bigint, other_no bigint, overlap bigint",
        )

    def hub_meetings(self) -> DataFrame:
        """Pair each posting with its n-gram's hub: the one at the earliest relative position."""
        rank_key = F.struct(F.col("entry.rest") / F.col("entry.size"), "entry")
        hubs = self.postings.groupBy("gram").agg(
            F.max(rank_key)["entry"].alias("other")
        )
        return LookupTable(self.stored(hubs), ["gram"]).attach(self.postings, "inner")

    def meetings_across(self, postings: DataFrame) -> DataFrame:
        """Return all pairs of postings that share an n-gram but differ in ``group``.

        Each n-gram's largest group is on only one side of the join, so it is never self-joined.
        """
        group_counts = postings.groupBy("gram", "group").count()
        total = F.sum("count")
        tile_size = self._rule.tile_texts
        layouts = group_counts.groupBy("gram").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            ceil_divide(total - F.max("count"), tile_size).alias("rows"),
            ceil_divide(total, tile_size).alias("columns"),
        )
        multi_group_layouts = LookupTable(
            self.stored(layouts.filter(F.col("rows") > 0)), ["gram"]
        )
        with_layout = self.stored(multi_group_layouts.attach(postings, "inner"))

        def assign_tiles(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
            salted = df.withColumn(
                salt_col, F.pmod(F.xxhash64("entry.text_no"), F.col(salt_col))
            )
            return salted.withColumn(
                explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
            )

        is_largest = F.col("group") == F.col("largest")
        left = assign_tiles(with_layout.filter(~is_largest), "rows", "columns")
        right = assign_tiles(with_layout, "columns", "rows").select(
            "gram",
            "rows",
            "columns",
            F.col("entry").alias("other"),
            F.when(~is_largest, F.col("group")).alias("other_group"),
        )
        pairs = left.join(right.hint("merge"), ["gram", "rows", "columns"])
        return pairs.filter(
            F.isnull("other_group") | (F.col("group") < F.col("other_group"))
        )

    def _groups_of(self, links: DataFrame) -> DataFrame:
        """Return ``text_no, group`` by contracting edge shards to star graphs and merging them."""
        links = self.stored(links.toDF("text_no", "other_no"))
        n_shards = links.count() // self._rule.tile_texts**2 + 1
        sharded = links.withColumn("shard", F.pmod(F.xxhash64("text_no"), n_shards))
        star_edges = map_groups(
            sharded, "shard", _contract_edges, "text_no bigint, group bigint"
        )
        components = connected_components(star_edges) if n_shards > 1 else star_edges
        return self.stored(components.toDF(*star_edges.columns))

    def components(self) -> DataFrame:
        """Return connected components as ``text_no, group``, each labeled by one of its members.

        Hub pairs are verified first, then the remaining candidates that span different groups.
        """
        hub_candidates = self.stored(self.candidates(self.hub_meetings()))
        hub_groups = self._groups_of(self.links(hub_candidates).drop("overlap"))
        with_text_no = self.postings.withColumn("text_no", F.col("entry.text_no"))
        with_group = LookupTable(hub_groups, ["text_no"]).attach(with_text_no)
        postings = with_group.select(
            "gram", "entry", F.coalesce("group", "text_no").alias("group")
        )
        unverified = self.candidates(self.meetings_across(self.stored(postings))).join(
            hub_candidates, ["text_no", "other_no"], "left_anti"
        )
        cross_group_edges = self.links(self.stored(unverified)).drop("overlap")
        return self._groups_of(hub_groups.union(cross_group_edges))


def similarity_join(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> SimilarTexts:
    """Return each pair of similar texts once. Exact duplicates are not paired with each other.

    See ``logloom.llm.documents`` for input edge cases. Thousands of mutually similar texts produce
    millions of pairs, so prefer ``similarity_groups`` if only the groups matter.
    """
    with _small_batch_workspace(docs.sparkSession) as scratch:
        index = _PrefixIndex(docs, rule, scratch)
        singletons = index.postings.withColumn("group", F.col("entry.text_no"))
        links = scratch.table(
            index.links(
                scratch.table(index.candidates(index.meetings_across(singletons)))
            )
        )
        text_sizes = index.texts.join(index.sets, "text_no").select(
            "text_no", "text_id", "size"
        )
        text_lookup = LookupTable(index.stored(text_sizes), ["text_no"])
        one_side = text_lookup.attach(links).select(
            "other_no", "overlap", "text_id", "size"
        )
        both_sides = text_lookup.attach(
            one_side.toDF("text_no", "overlap", "other_text_id", "other_size")
        )
        similarity = F.col("overlap") / (
            F.col("size") + F.col("other_size") - F.col("overlap")
        )
        pairs = materialize(
            both_sides.select(
                "text_id", "other_text_id", similarity.alias("similarity")
            )
        )
    return SimilarTexts(pairs, docs.select(document_id(), _text_id()))


def similarity_groups(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id`` for each row.

    The groups are the connected components of ``similarity_join``. Each text is first compared
    with one hub per prefix n-gram, which connects a cluster of near-duplicates in linear time. The
    full join then runs only between texts that are still in different groups.

    ``component_id`` is the smallest document id in the group, and is null only if no document in
    the group has an id. See ``logloom.llm.documents`` for other input edge cases.
    """
    with _small_batch_workspace(docs.sparkSession) as scratch:
        index = _PrefixIndex(docs, rule, scratch)
        texts = index.stored(
            index.texts.join(index.sets.select("text_no", "size"), "text_no")
            .join(index.components(), "text_no", "left")
            .withColumn("group", F.coalesce("group", "text_no"))
        )
        min_ids = index.stored(
            texts.groupBy("group").agg(F.min("first_id").alias("leader"))
        )
        labeled = (
            LookupTable(min_ids, ["group"])
            .attach(texts)
            .select("text_id", "size", "leader")
        )
        members = scratch.table(docs.select(document_id(), _text_id()))
        joined = LookupTable(index.stored(labeled), ["text_id"]).attach(members)
        component_id = F.when(F.col("size") > 0, F.col("leader")).otherwise(
            F.col("doc_id")
        )
        result = joined.select("doc_id", "size", component_id).toDF(*_GROUP_COLUMNS)
        return materialize(limit_partitions(result, members.count()))
