"""Pack related documents into context windows iteratively, keeping all state in tables.

A chain is a sequence of documents that is split into windows. Its seed is the document that starts
its last window. In each iteration, every seed queries all shards for unassigned neighbours. A
document's shard selects its top two candidate seeds, and the document is assigned to the one that
ranks it higher. Each seed appends its assigned documents in descending score order until its window
is full. The number of chains grows with the corpus, but the number of iterations barely does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from logloom.functions.numbers import integer_divide
from logloom.llm.retrieval import CorpusWeights, offer_neighbors
from logloom.operators.ordering import number_rows
from logloom.scratch import Workspace, limit_partitions, materialize, workspace
from logloom.sources.tables import create_literal_df

# Each segment counts as at least this many tokens when sizing shards, which bounds rows per shard.
_MIN_LOAD = 512
# The partial last windows of this many chains are concatenated, so only one window needs padding.
_CHAINS_PER_REMNANT = 1024
_CHAIN_BITS = _WINDOW_BITS = 32
_STATE_COLUMNS = ["number", "key", "size", "chain", "position"]
_LAYOUT_SCHEMA = (
    "key bigint, skipped bigint, length bigint, sequence_id bigint, offset bigint"
)


def _exclusive_prefix_sum(name: str, order: WindowSpec) -> Column:
    return F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        name
    )


@dataclass(frozen=True)
class _Chains:
    """Transformations of the packing state, a table with ``_STATE_COLUMNS``.

    The state holds each segment's chain and start position, both null while it is unassigned.
    """

    count: int
    window: int

    def heads(self, state: DataFrame) -> DataFrame:
        """Return each chain's ``end`` and its last window's free capacity (``room``) and ``seed``.

        Unassigned segments are distributed across chains, and ``load`` is each chain's total. If a
        chain has no open window, its first unassigned segment becomes the new seed, and ``opener``
        holds that segment's state row.
        """
        position, size = F.col("position"), F.col("size")
        opens_window = F.pmod(-position, self.window) < size
        unassigned_number = F.when(position.isNull(), F.col("number"))
        chain = F.coalesce("chain", F.col("number") % self.count).alias("chain")
        chains = state.groupBy(chain).agg(
            F.coalesce(F.max(position + size), F.lit(0)).alias("position"),
            F.max_by("key", F.when(opens_window, position)).alias("seed"),
            F.sum(F.when(position.isNull(), F.greatest(size, F.lit(_MIN_LOAD)))).alias(
                "load"
            ),
            *(
                F.min_by(name, unassigned_number).alias(name)
                for name in ("number", "key", "size")
            ),
        )
        needs_seed = (position % self.window == 0) & size.isNotNull()
        end = position + F.when(needs_seed, size).otherwise(0)
        return chains.select(
            "chain",
            "load",
            end.alias("end"),
            F.pmod(-end, self.window).alias("room"),
            F.when(needs_seed, F.col("key")).otherwise(F.col("seed")).alias("seed"),
            F.when(needs_seed, F.struct(*_STATE_COLUMNS)).alias("opener"),
        )

    def settle(self, candidates: DataFrame) -> DataFrame:
        """Assign each candidate segment to one chain, keeping those that start in its window."""
        by_score = Window.partitionBy("chain").orderBy(F.desc("score"), "number")
        by_shard_rank = Window.partitionBy("chain", "shard").orderBy("rank")
        numbered = candidates.withColumn("place", F.row_number().over(by_score))
        cross_shard_offset = F.col("place") - F.row_number().over(by_shard_rank)
        ranked = numbered.withColumn("rank", F.col("rank") + cross_shard_offset)
        priority = F.shiftleft("rank", _CHAIN_BITS) + F.col("lot")
        columns = ("key", "size", "chain", "end", "score")
        assigned = ranked.groupBy("number").agg(
            *(F.min_by(c, priority).alias(c) for c in columns)
        )
        end = F.col("end")
        positioned = assigned.withColumn(
            "position", end + _exclusive_prefix_sum("size", by_score)
        )
        return positioned.filter(
            F.col("position") < end + F.pmod(-end, self.window)
        ).select(*_STATE_COLUMNS)

    def _cut(self, stretches: DataFrame) -> DataFrame:
        """Split segment spans at window boundaries."""
        start = F.col("position")
        end = F.col("position") + F.col("size")
        bounds = F.sequence(start - start % self.window, end - 1, F.lit(self.window))
        span_start = F.greatest("bound", start)
        size = F.least(end, F.col("bound") + self.window) - span_start
        updates = {
            "skipped": F.col("skipped") + span_start - start,
            "size": size,
            "position": span_start,
        }
        return (
            stretches.withColumn("bound", F.explode(bounds))
            .withColumns(updates)
            .drop("bound")
        )

    def pieces(self, state: DataFrame, heads: DataFrame) -> DataFrame:
        """Split chains into windows, concatenating their partial last windows into extra chains."""
        remnant = (
            self.count + integer_divide(F.col("chain"), _CHAINS_PER_REMNANT)
        ).alias("remnant")
        tails = heads.select("*", remnant, (F.col("end") % self.window).alias("tail"))
        remnant_offset = _exclusive_prefix_sum(
            "tail", Window.partitionBy("remnant").orderBy("chain")
        ).alias("ahead")
        tail_start = (F.col("end") - F.col("tail")).alias("closed")
        tail_mapping = tails.select("chain", "remnant", tail_start, remnant_offset)
        tail_offset = F.col("position") - F.col("closed")
        updates = {
            "chain": F.when(tail_offset < 0, F.col("chain")).otherwise(
                F.col("remnant")
            ),
            "position": F.when(tail_offset < 0, F.col("position")).otherwise(
                F.col("ahead") + tail_offset
            ),
        }
        segments = state.withColumn("skipped", F.lit(0).cast("bigint"))
        spans = self._cut(
            self._cut(segments).join(tail_mapping, "chain").withColumns(updates)
        )
        sequence_id = F.shiftleft("chain", _WINDOW_BITS) + integer_divide(
            F.col("position"), self.window
        )
        return spans.select(
            "key",
            "skipped",
            F.col("size").alias("length"),
            sequence_id.alias("sequence_id"),
            (F.col("position") % self.window).alias("offset"),
        )


def _apply_placements(state: DataFrame, placements: DataFrame) -> DataFrame:
    """Merge the chain and position of newly assigned segments into the state."""
    return (
        state.union(placements)
        .groupBy("number")
        .agg(*(F.max(c).alias(c) for c in _STATE_COLUMNS[1:]))
    )


def _number_segments(segments: DataFrame, scratch: Workspace) -> DataFrame:
    """Number the segments by ID and content, so results are independent of storage layout."""
    order = ["no_id", "doc_id", "start", "checksum", "doc_tokens"]
    flagged = segments.withColumn("no_id", F.isnull("doc_id"))
    numbered = number_rows(flagged.select(*order, "key", "size"), order, "number")
    return scratch.table(numbered.select("number", "key", "size"))


def fill_windows(
    segments: DataFrame,
    id_limit: int,
    window: int,
    chain_windows: int,
    shard_tokens: int,
) -> DataFrame:
    """Pack stored segments and return a materialized ``_LAYOUT_SCHEMA`` table, one row per span."""
    spark = segments.sparkSession
    num_segments, num_tokens, max_terms = segments.selectExpr(
        "count(*)", "sum(size)", "max(n_terms)"
    ).first()
    if not num_segments:
        return create_literal_df(spark, [], _LAYOUT_SCHEMA)
    weights = CorpusWeights.measure(segments, id_limit, num_segments, num_tokens)
    weights = weights.in_single_precision(max_terms)
    chains = _Chains(num_tokens // (window * chain_windows) + 1, window)
    terms = segments.select("key", "terms", "counts")
    with workspace(spark) as scratch:
        null_bigint = F.lit(None).cast("bigint")
        state = _number_segments(segments, scratch).withColumns(
            {"chain": null_bigint, "position": null_bigint}
        )
        while True:
            metrics = Observation()
            heads = limit_partitions(chains.heads(state), num_segments).observe(
                metrics, F.sum("load").alias("load")
            )
            heads = scratch.table(heads)
            if not metrics.get["load"]:
                return materialize(
                    limit_partitions(chains.pieces(state, heads), num_segments)
                )
            new_seeds = heads.filter("opener IS NOT NULL").select("opener.*")
            unassigned = state.filter("chain IS NULL").join(
                new_seeds, "key", "left_anti"
            )
            pool = unassigned.select("number", "key", "size").join(terms, "key")
            open_chains = heads.filter("room > 0").withColumnRenamed("seed", "key")
            queries = open_chains.join(terms, "key").select(
                "chain", "end", "room", "terms"
            )
            num_shards = min(metrics.get["load"] // shard_tokens + 1, num_segments)
            with workspace(spark) as iteration_scratch:
                candidates = offer_neighbors(
                    pool, num_shards, queries, chains.count, weights, iteration_scratch
                )
                placements = new_seeds.union(chains.settle(candidates))
                state = scratch.table(
                    limit_partitions(_apply_placements(state, placements), num_segments)
                )
