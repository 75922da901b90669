"""Approximate nearest neighbour search by cosine similarity, using LSH collision counting.

Each random projection stores the projected unit vectors in a sorted array. A query centres a
window on its own projection in every array, and vectors that fall in enough windows are scored
exactly. The windows are widened (virtual rehashing) until enough verified candidates lie within
the search radius. See Huang et al., "Query-aware locality-sensitive hashing for approximate
nearest neighbor search", 2015.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.tasks import Columns, as_matrix, map_batches
from logloom.scratch import materialize, workspace
from logloom.sources.tables import create_literal_df

_QUERIES_PER_BLOCK = 1024
_QUERIES_PER_TASK = 1 << 20
_WAVE_GROWTH = 8
# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0
# Sorting by these columns puts a shard's vectors directly before the queries that search them.
_BATCH_KEY_COLUMNS = ["task", "dimensions", "is_query"]
_RESULT_SCHEMA = "id bigint, hash bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class CollisionRule:
    """LSH parameters. Windows extend ``half_width`` times the radius on each side of the query.

    A vector exactly at the radius misses the collision threshold with a probability of about
    ``miss_chance``, and closer vectors far less often. More projections reduce false positives.
    """

    projections: int = 128
    half_width: float = 1.1
    miss_chance: float = 0.05
    first_radius: float = 0.25
    growth: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.first_radius <= 0
            or self.growth <= 1
            or not 0 < self.projections < 2**16
        ):
            raise ValueError(f"A search by {self} would never end")

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        collision_prob = 2 * NormalDist().cdf(self.half_width) - 1
        expected = self.projections * collision_prob
        collision_dist = NormalDist(
            expected, math.sqrt(expected * (1 - collision_prob))
        )
        return min(
            max(math.floor(collision_dist.inv_cdf(self.miss_chance)), 1),
            self.projections,
        )


class _Vectors:
    """A batch of ``id, vector`` rows, sorted by id."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("hash", "ascending")])
        self.ids = self.rows["id"].to_numpy()
        matrix = as_matrix(self.rows["vector"]).astype(np.float64)
        # Scaling by a power of two preserves the cosine exactly and keeps squares in float range.
        self.values = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    def project(self, directions: np.ndarray) -> np.ndarray:
        return directions @ self.values.T / self.norms


class _TopK:
    """The top-k verified candidates in a shard for one query, by descending score."""

    def __init__(self, shard: _Vectors, queries: _Vectors, query_idx: int, count: int):
        self._shard = shard
        self._queries = queries
        self._query = query_idx
        self._count = count
        self._score_to_beat = queries.rows["score_to_beat"][query_idx].as_py()
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def verify(self, rows: np.ndarray) -> None:
        shard, queries = self._shard, self._queries
        rows = rows[shard.ids[rows] != queries.ids[self._query]]
        # Unlike a matrix product, this sum gives identical vectors exactly equal scores.
        products = (shard.values[rows] * queries.values[self._query]).sum(axis=1)
        scores = np.append(
            self.scores, products / (shard.norms[rows] * queries.norms[self._query])
        )
        rows = np.append(self.rows, rows)
        top_indices = np.lexsort((rows, -scores))[: self._count]
        self.rows, self.scores = rows[top_indices], scores[top_indices]

    def radius(self) -> float:
        """Return the maximum distance at which a vector could still enter the global top k."""
        kth_score = self.scores[-1] if len(self.rows) == self._count else -math.inf
        return math.sqrt(max(2 - 2 * max(kth_score, self._score_to_beat), 0))


class _SortedProjections:
    """LSH index of one shard, with its vectors sorted by value along each projection."""

    def __init__(self, rule: CollisionRule, shard: _Vectors):
        self.shard = shard
        self._rule = rule
        self._size = len(shard.ids)
        rng = np.random.default_rng(rule.seed)
        self._directions = rng.standard_normal(
            (rule.projections, shard.values.shape[1])
        )
        self._values = shard.project(self._directions)
        self._members = (
            np.argsort(self._values).astype(np.min_scalar_type(self._size)).ravel()
        )
        self._values.sort()

    def _places(self, bounds: np.ndarray) -> np.ndarray:
        """Return the lower-bound offset into ``_members`` for each query and projection."""
        local_offsets = np.stack(
            list(map(np.searchsorted, self._values, bounds)), axis=1
        )
        return local_offsets + self._size * np.arange(self._rule.projections)

    def search(self, queries: _Vectors, top_ks: list[_TopK]) -> None:
        rule = self._rule
        members = self._members
        threshold = self._rule.threshold
        centres = queries.project(self._directions)
        collisions = np.zeros((len(top_ks), self._size), np.uint16)
        active, radii = np.arange(len(top_ks)), np.full(len(top_ks), rule.first_radius)
        lows = highs = self._places(centres)
        while len(active):
            half_widths = np.where(
                radii < _MAX_DISTANCE, rule.half_width * radii, np.inf
            )
            new_lows = self._places(centres[:, active] - half_widths)
            new_highs = self._places(centres[:, active] + half_widths)
            starts = np.hstack([new_lows, highs])
            stops = np.hstack([lows, new_highs])
            for query_idx, *bounds in zip(active, starts.tolist(), stops.tolist()):
                new_hits = np.concatenate(
                    [members[start:stop] for start, stop in zip(*bounds)]
                )
                counts = collisions[query_idx] + np.bincount(
                    new_hits, minlength=self._size
                )
                is_new_candidate = (collisions[query_idx] < threshold) & (
                    counts >= threshold
                )
                top_ks[query_idx].verify(np.flatnonzero(is_new_candidate))
                collisions[query_idx] = counts
            required_radii = np.array(
                [top_ks[query_idx].radius() for query_idx in active]
            )
            is_active = (required_radii > radii) & (radii < _MAX_DISTANCE)
            radii = np.minimum(required_radii, radii * rule.growth)[is_active]
            active, lows, highs = (
                active[is_active],
                new_lows[is_active],
                new_highs[is_active],
            )


@dataclass(frozen=True)
class _BruteForce:
    shard: _Vectors

    def search(self, _queries: _Vectors, top_ks: list[_TopK]) -> None:
        for top_k in top_ks:
            top_k.verify(np.arange(len(self.shard.ids)))


_Indexer = Callable[[_Vectors], _SortedProjections | _BruteForce]


def _iter_grouped_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(key, rows)`` slices of at most one block with equal ``_BATCH_KEY_COLUMNS``."""
    for batch in batches:
        keys = np.stack(
            [batch[name].cast(pa.int32()).to_numpy() for name in _BATCH_KEY_COLUMNS],
            axis=1,
        )
        is_start = np.diff(keys, axis=0, prepend=-1).any(axis=1)
        is_start[::_QUERIES_PER_BLOCK] = True
        for start, stop in pairwise([*np.flatnonzero(is_start), len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _stream_queries(
    indexer: _Indexer, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Index each incoming shard, then run the queries that follow it, one block at a time."""
    index = index_key = None
    for (*group_key, is_query), group in groupby(
        _iter_grouped_batches(batches), itemgetter(0)
    ):
        tables = (pa.table(rows) for _, rows in group)
        if not is_query:
            index, index_key = indexer(_Vectors(pa.concat_tables(tables))), group_key
        elif group_key == index_key:
            for block in map(_Vectors, tables):
                top_ks = [
                    _TopK(index.shard, block, i, count) for i in range(len(block.ids))
                ]
                index.search(block, top_ks)
                neighbor_counts = [len(top_k.rows) for top_k in top_ks]
                yield (
                    block.ids.repeat(neighbor_counts),
                    block.rows["hash"].to_numpy().repeat(neighbor_counts),
                    index.shard.ids[np.concatenate([top_k.rows for top_k in top_ks])],
                    np.concatenate([top_k.scores for top_k in top_ks]),
                )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id, vector, hash, dimensions`` for distinct, finite, non-zero vectors with an id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    renamed_df = valid_df.select(F.col("vec_id").cast("bigint"), "embedding").toDF(
        "id", "vector"
    )
    derived_columns = {
        "hash": F.xxhash64("id", "vector"),
        "dimensions": F.size("vector"),
    }
    return renamed_df.distinct().withColumns(derived_columns)


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    """Yield all shard ids in consecutive ranges (waves) of geometrically increasing size."""
    start = 0
    while start < num_shards:
        stop = min(max(start, 1) * _WAVE_GROWTH, num_shards)
        yield range(start, stop)
        start = stop


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]).cast("bigint"), F.lit(values[-1])))


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    window = Window.partitionBy("id", "hash").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= count
    )


def _partition_by_shard(
    sharded_df: DataFrame, queries: DataFrame, num_queries: int, wave: range
) -> DataFrame:
    """Partition a wave by shard, sorting each shard's vectors before its queries.

    A shard is replicated, with the queries split across the replicas, only if cores would
    otherwise be idle or there are enough queries to make the replication cost negligible.
    """
    parallelism = sharded_df.sparkSession.sparkContext.defaultParallelism
    replicas = max(
        math.ceil(parallelism / len(wave)), math.ceil(num_queries / _QUERIES_PER_TASK)
    )
    vector_df = sharded_df.filter(F.col("shard").between(wave[0], wave[-1])).select(
        "*",
        _explode_range(range(replicas)).alias("lane"),
        F.lit(False).alias("is_query"),
    )
    replica_id = F.pmod("hash", replicas).alias("lane")
    query_df = queries.select(
        "*",
        _explode_range(wave).alias("shard"),
        replica_id,
        F.lit(True).alias("is_query"),
    )
    task_id = ((F.col("shard") - wave[0]) * replicas + F.col("lane")).cast("int")
    union_df = vector_df.unionByName(query_df, allowMissingColumns=True).withColumn(
        "task", task_id
    )
    return union_df.repartitionById(len(wave) * replicas, "task").sortWithinPartitions(
        _BATCH_KEY_COLUMNS
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    shard_rows: int,
    indexer: _Indexer,
) -> DataFrame:
    """Run the queries against every shard and merge the per-shard top-k results.

    Shards are searched in waves. Results from earlier waves bound the search radius in later
    ones, so the windows narrow as the table grows.
    """
    if count < 1:
        raise ValueError(f"The number of neighbours must be positive, not {count}")

    spark = vectors.sparkSession
    with workspace(spark) as scratch:
        vectors, queries = scratch.table(_prepare_vectors(vectors)), scratch.table(
            _prepare_vectors(queries)
        )
        num_shards = vectors.count() // shard_rows + 1
        num_queries = queries.count()
        sharded_df = vectors.withColumn("shard", F.pmod("hash", num_shards))
        top_k = _select_top_k(create_literal_df(spark, [], _RESULT_SCHEMA), count)
        for wave in _iter_shard_waves(num_shards):
            kth_scores = top_k.filter(F.col("rank") == count).select(
                "id", "hash", "score"
            )
            bounded_queries = queries.join(kth_scores, ["id", "hash"], "left").select(
                *queries.columns,
                F.coalesce("score", F.lit(-math.inf)).alias("score_to_beat"),
            )
            wave_df = _partition_by_shard(
                sharded_df, bounded_queries, num_queries, wave
            )
            matches = map_batches(
                wave_df, partial(_stream_queries, indexer, count), _RESULT_SCHEMA
            )
            top_k = scratch.table(
                _select_top_k(matches.unionByName(top_k.drop("rank")), count)
            )
        return materialize(
            top_k.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
        )


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    *,
    rule: CollisionRule = CollisionRule(),
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``count`` approximate neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is
    indexed, in shards of about ``shard_rows`` rows. The score is the exact cosine similarity, ties
    are broken by the smaller id, and rows with the query's own id are excluded.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate rows count once. Only vectors of the same dimension are compared,
    and a query with fewer than ``count`` candidates returns all of them.
    """
    return _search(
        vectors, queries, count, shard_rows, partial(_SortedProjections, rule)
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, count: int = 5
) -> float | None:
    """Return the recall of ``results`` against brute force, or None if no neighbours exist."""
    join_keys = ["query_id", "vec_id"]
    hits = results.select(*join_keys).distinct().withColumn("hit", F.lit(1))
    ground_truth = _search(vectors, queries, count, 4096, _BruteForce).join(
        hits, join_keys, "left"
    )
    return ground_truth.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
