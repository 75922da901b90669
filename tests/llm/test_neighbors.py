"""Test collision-counting nearest neighbor search against brute force."""

import math

import numpy as np
import pytest

from logloom.llm import neighbors as search
from logloom.llm import queries
from logloom.llm.neighbors import CollisionRule, measure_recall, nearest_neighbors
from logloom.llm.tasks import map_batches
from logloom.session import session_setting
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def recall_by_brute_force(results, rows, query_ids):
    ids = np.array([vec_id for vec_id, _ in rows])
    unit_vectors = np.array([vector for _, vector in rows], float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        del similarities[query_id]
        ranks, neighbors, scores = zip(
            *(row[1:] for row in sorted(results) if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [similarities[vec_id] for vec_id in neighbors], abs=1e-12
        )
        hits += len(
            set(neighbors) & set(sorted(similarities, key=similarities.get)[-5:])
        )
    return hits / (5 * len(query_ids))


def test_stored_embeddings_meet_recall_target(spark, data_dir):
    stored_rows = table_rows(data_dir, "embeddings")
    rows = [
        (row["vec_id"], row["embedding"]) for row in stored_rows if row["embedding"]
    ]
    results = collect_rows(queries.embedding_neighbors(spark, data_dir))
    assert (
        recall_by_brute_force(results, rows, [n for n, _ in rows if n % 50 == 0]) >= 0.9
    )


def test_merges_shards_and_measured_recall_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate((rng.normal(size=(3000, 32)) * rng.random((3000, 1))).tolist())
    )
    vectors_df = create_vectors_df(spark, rows)
    queries_df = create_vectors_df(spark, rows[::30])
    neighbors_df = nearest_neighbors(vectors_df, queries_df, shard_rows=150)
    assert (
        recall_by_brute_force(collect_rows(neighbors_df), rows, range(0, 3000, 30))
        >= 0.95
    )

    low_recall_df = nearest_neighbors(
        vectors_df, queries_df, rule=CollisionRule(projections=16, miss_chance=0.9)
    )
    recall = recall_by_brute_force(
        collect_rows(low_recall_df), rows, range(0, 3000, 30)
    )
    assert recall < 0.9 and measure_recall(
        low_recall_df, vectors_df, queries_df
    ) == pytest.approx(recall)


def test_shuffled_vector_count_does_not_grow_with_query_blocks(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(12_000, 4)).tolist()))
    vectors_df = create_vectors_df(spark, rows[:40])
    shuffled_counts = []

    def map_batches_spy(partitioned_df, *args):
        shuffled_counts.append(partitioned_df.filter("NOT is_query").count())
        return map_batches(partitioned_df, *args)

    monkeypatch.setattr(search, "map_batches", map_batches_spy)
    # A small Arrow batch size also splits the shard itself across several batches.
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        small_result_df = nearest_neighbors(
            vectors_df, create_vectors_df(spark, rows[:100])
        )
    large_result_df = nearest_neighbors(vectors_df, create_vectors_df(spark, rows))
    assert shuffled_counts[0] == shuffled_counts[
        1
    ] and large_result_df.count() == 5 * len(rows)
    assert_same_rows(
        large_result_df.filter("query_id < 100"), collect_rows(small_result_df)
    )


def test_breaks_ties_by_lowest_id(spark):
    rows = [(n, [0.3, 0.7, -0.1]) for n in range(400)]
    neighbors_df = nearest_neighbors(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows[2:3]),
        shard_rows=90,
    )
    assert [row[2] for row in sorted(collect_rows(neighbors_df))] == [0, 1, 3, 4, 5]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [0.0, 1e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    expected = [(1, 1, 3, 0.0), (1, 2, 2, -1.0), (2, 1, 3, 0.0), (2, 2, 1, -1.0)]
    assert_same_rows(
        nearest_neighbors(vectors_df, vectors_df),
        [*expected, (3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    )


def test_empty_inputs_return_no_neighbors(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbors(empty_df, single_row_df).isEmpty()
        and nearest_neighbors(single_row_df, empty_df).isEmpty()
    )
