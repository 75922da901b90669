"""Tests for the operators that handle key skew and spread large groups across tasks."""

import random
from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from logloom.operators.chains import build_chains
from logloom.operators.expansion import repeat_rows
from logloom.operators.joins import LookupTable
from logloom.operators.ordering import (
    number_rows,
    sort_with_salting,
    with_neighbors,
    with_exclusive_prefix_sum,
)
from logloom.operators.sketches import fingerprint, heavy_hitters
from logloom.operators.weighted_choices import WeightedChoices
from logloom.session import session_setting
from logloom.sources.tables import create_literal_df
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(20_000, numPartitions=8).withColumn("key", key)


def test_number_rows_handles_groups_with_nulls_and_duplicates(spark, either_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "a", "", None]), rng.choice([None, 1, 2, 3, n]))
        for n in range(3000)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), row[1] is not None, row[1])
    )
    groups = [
        list(members) for _, members in groupby(sorted_rows, key=lambda row: row[0])
    ]
    df = create_literal_df(spark, rows, "name string, value bigint")
    assert_same_rows(
        number_rows(df, ["value"], "place", by=["name"], size_name="size"),
        [
            (*row, index, len(group))
            for group in groups
            for index, row in enumerate(group)
        ],
    )


def test_number_rows_orders_strings_by_code_point(spark, either_scale):
    words = ["a", "Z", "", "é", "\uffff", "😀", "a", "a "]
    numbered_df = number_rows(
        create_literal_df(spark, zip(words), "word string"), ["word"], "place"
    )
    assert_same_rows(numbered_df, zip(sorted(words), range(len(words))))


def test_number_rows_handles_empty_input(spark):
    empty_df = create_literal_df(spark, [], "name string, value int")
    assert number_rows(empty_df, ["value"], "place").count() == 0
    assert number_rows(empty_df, ["value"], "place", by=["name"]).count() == 0


def test_sort_with_salting_spreads_duplicates_across_partitions(spark, no_broadcast):
    sorted_df = sort_with_salting(make_skewed_df(spark, 0).select("key"), ["key"])
    assert max_partition_fraction(sorted_df) < 0.25
    keys = collect_rows(sorted_df)
    assert keys == sorted(keys)


def test_neighbors_cross_block_boundaries_but_not_groups(spark):
    df = spark.range(18_000).select(
        (F.col("id") % 2).alias("name"), F.expr("id div 2").alias("place"), "id"
    )
    neighbors_df = with_neighbors(df, "id", "place", by=["name"]).select(
        "id", "prev_id", "next_id"
    )
    assert_same_rows(
        neighbors_df,
        [
            (n, n - 2 if n > 1 else None, n + 2 if n < 17_998 else None)
            for n in range(18_000)
        ],
    )


def test_build_chains_splices_in_transitively_connected_cycles(spark):
    # Each link's predecessor and its source and target junctions. Only 6 and 7 form a chain.
    links = [(1, "cd"), (0, "dc"), (3, "bc"), (2, "cb"), (5, "ab"), (4, "ba")]
    links += [(None, "-a"), (6, "a-"), (8, "aa"), (9, "aa")]
    rows = [
        (step, origin, *endpoints, 10) for step, (origin, endpoints) in enumerate(links)
    ]
    links_df = create_literal_df(
        spark, rows, "step int, origin int, junction string, to string, amount int"
    )
    chain = build_chains(links_df).orderBy("place").collect()
    assert [(row.chain, row.place, row.total) for row in chain] == [
        (6, n, 10 * n) for n in range(1, 11)
    ]
    assert all((a.step, a.to) == (b.origin, b.junction) for a, b in pairwise(chain))


def test_build_chains_excludes_finished_chains_from_later_iterations(
    spark, no_broadcast
):
    origin_expr = "IF(id BETWEEN 1 AND 20, id - 1, NULL) AS origin"
    links_df = spark.range(2000).selectExpr(
        "id AS step", origin_expr, "0 AS junction", "id AS amount"
    )
    original_join = type(links_df).join
    right_row_counts = []

    def join_spy(left, right, on, *how):
        right_row_counts.extend([right.count()] if on == "origin" else [])
        return original_join(left, right, on, *how)

    with patch.object(type(links_df), "join", join_spy):
        chains_df = build_chains(links_df)
    assert max(right_row_counts[1:]) <= 21
    assert_same_rows(
        chains_df.select("step", "chain", "place", "total"),
        [
            (n, 0, n + 1, n * (n + 1) // 2) if n <= 20 else (n, n, 1, n)
            for n in range(2000)
        ],
    )


def test_exclusive_prefix_sum_spans_partitions(spark, either_scale):
    df = spark.range(500).selectExpr("499 - id AS key", "499 - id AS amount")
    prefix_sum_df = with_exclusive_prefix_sum(df, ["key"], "amount", "before")
    assert_same_rows(prefix_sum_df, [(n, n, n * (n - 1) // 2) for n in range(500)])


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts_df = create_literal_df(
        spark, [(1, 200_001), (2, 1), (3, 0), (4, -1), (5, None)], "id int, n int"
    )
    repeated_df = repeat_rows(counts_df, F.col("n"), "copy").drop("n")
    assert_same_rows(
        repeated_df, [(2, 0), *((1, copy_index) for copy_index in range(200_001))]
    )
    assert max_partition_fraction(repeated_df) < 0.25


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_scale, how):
    df = make_skewed_df(spark, 3).union(
        create_literal_df(spark, [(-1, None)], "id bigint, key bigint")
    )
    lookup_df = spark.range(0, 9000, 3).select(
        F.col("id").cast("int").alias("key"), F.hex("id")
    )
    expected_df = df.join(lookup_df, "key", how)
    actual_df = LookupTable(lookup_df, ["key"]).attach(df, how)
    assert_same_rows(actual_df.select(expected_df.columns), collect_rows(expected_df))


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_in_large_table_salts_hot_key(spark, no_broadcast, hot_key):
    lookup_df = spark.range(20_000).select(
        F.nullifzero("id").alias("key"), F.col("id").alias("value")
    )
    joined_df = LookupTable(lookup_df, ["key"], null_safe=True).attach(
        make_skewed_df(spark, hot_key)
    )
    assert joined_df.filter(F.isnull("value")).count() == 0
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_broadcasts_based_on_uncompressed_size(spark):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000)
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "900KB"):
        assert not LookupTable(lookup_df, ["key"]).fits_broadcast
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2m"):
        plan = get_physical_plan(
            LookupTable(lookup_df, ["key"]).attach(make_skewed_df(spark, 1))
        )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    )
    [(item, estimate, total)] = collect_rows(
        heavy_hitters(spark.range(400_000), value, 0.01)
    )
    assert (item, total) == (-1, 400_000)
    assert abs(estimate - 4000) <= 1000


def test_heavy_hitters_handles_empty_input(spark):
    assert heavy_hitters(spark.range(0), F.col("id"), 0.01).count() == 0


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def fingerprint_rows(*rows):
        return fingerprint(create_literal_df(spark, rows, "key string, value string"))

    assert fingerprint_rows(("a", None), ("b", "c")) == fingerprint_rows(
        ("b", "c"), ("a", None)
    )
    assert (
        len(
            {
                fingerprint_rows(("a", None)),
                fingerprint_rows((None, "a")),
                fingerprint_rows(*[("a", None)] * 3),
            }
        )
        == 3
    )


def test_weighted_choices_match_weights_for_evenly_spaced_draws(spark, either_scale):
    weights = [("a", "rare", 1), ("a", None, 4), ("a", "hot", 995), (None, "only", 7)]
    choices = WeightedChoices(
        create_literal_df(spark, weights, "g string, v string, weight bigint"), ["g"]
    )
    df = spark.range(1000).withColumn("g", F.explode(F.lit(["a", None, "unknown"])))
    counts_df = choices.draw(df, (F.col("id") + 0.5) / 1000).groupBy("g", "v").count()
    assert_same_rows(
        counts_df, [*weights[:3], (None, "only", 1000), ("unknown", None, 1000)]
    )
