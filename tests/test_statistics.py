"""Tests for computing and merging column statistics, quantiles and log quality metrics."""

from collections import defaultdict
from datetime import date

import pytest

from logloom.functions.domains import IntegerRange
from logloom.operators.log_quality import (
    audit_shard_clocks,
    measure_independence,
    measure_uniformity,
)
from logloom.operators.statistics import (
    estimate_column_quantiles,
    compute_column_stats,
    merge_stats,
    compute_mergeable_stats,
)
from logloom.plans import statistics
from logloom.sources.tables import create_literal_df
from tests import expected
from tests.support import assert_same_rows, collect_rows, table_rows


@pytest.fixture
def sample(spark):
    rows = [
        (1, "", None, 2**62 + 1),
        (1, "😀a", None, 2**62 + 1),
        (2, "", None, None),
        (2, None, None, None),
    ]
    return create_literal_df(
        spark, rows, "part int, text string, nothing string, number bigint"
    )


def test_exact_stats_distinguish_empty_string_from_null(sample):
    assert_same_rows(
        compute_column_stats(sample, ["text", "nothing", "number"]),
        [
            ("text", 4, 1, 2, None, None, "", "😀a", 2 / 3, 2),
            ("nothing", 4, 4, 0, *[None] * 6),
            ("number", 4, 2, 1, 2**62 + 1, 2**62 + 1, *[None] * 4),
        ],
    )
    assert_same_rows(
        compute_column_stats(sample.limit(0), ["text"]),
        [("text", 0, 0, 0, *[None] * 6)],
    )


def test_unknown_column_raises(sample):
    with pytest.raises(ValueError, match="Unknown columns: size"):
        compute_column_stats(sample, ["text", "size"], ["part"])


def test_merge_stats_counts_distinct_values_across_partitions(sample):
    stats_df = compute_mergeable_stats(sample, ["text", "nothing"], ["part"])
    assert_same_rows(
        merge_stats(stats_df, ["text", "nothing"]),
        [
            ("text", 2, 4, 1, b"", "😀a".encode(), 2 / 3, 2, 2),
            ("nothing", 2, 4, 4, *[None] * 4, 0),
        ],
    )
    assert_same_rows(
        merge_stats(stats_df.filter("part = 3"), ["text"]),
        [("text", 0, 0, 0, *[None] * 4, 0)],
    )


def test_quantiles_preserve_precision_and_skip_all_null_groups(sample):
    quantiles_df = estimate_column_quantiles(sample, ["number"], [50], ["part"])
    assert_same_rows(quantiles_df, [(1, "number", 50, 2, 2**62 + 1)])


def test_new_stats_overwrite_only_selected_columns(spark, tmp_path):
    for row_count, columns in ((1, ["a", "b"]), (2, ["b"])):
        spark.range(row_count).selectExpr("id a", "id b").write.parquet(
            f"{tmp_path}/{row_count}/access_records.parquet"
        )
        stats_df = statistics.table_column_stats(
            spark, f"{tmp_path}/{row_count}", f"{tmp_path}/stats", columns
        )
    assert_same_rows(stats_df.select("column_name", "row_count"), [("a", 1), ("b", 2)])


def test_merged_daily_stats_match_direct_computation(spark, data_dir):
    rows_in_range = [
        row
        for row in table_rows(data_dir, "access_records")
        if row["ts"] and date(2024, 1, 3) <= row["ts"].date() <= date(2024, 1, 12)
    ]
    merged_stats = collect_rows(statistics.partition_stats_merge(spark, data_dir))
    assert sorted(row[0] for row in merged_stats) == sorted(statistics.PROFILED_COLUMNS)
    for column, *metrics, approx_distinct in merged_stats:
        values = [row[column] for row in rows_in_range if row[column] is not None]
        counts = [
            len({row["ts"].date() for row in rows_in_range}),
            len(rows_in_range),
            len(rows_in_range) - len(values),
        ]
        if isinstance(values[0], str):
            lengths = list(map(len, values))
            value_stats = [
                None,
                None,
                pytest.approx(sum(lengths) / len(lengths)),
                max(lengths),
            ]
        else:
            value_stats = [min(values), max(values), None, None]
        assert metrics == counts + value_stats
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in table_rows(data_dir, "access_records"):
        for column in ("duration_ms", "response_bytes", "bytes_sent"):
            if row[column] is not None:
                values_by_group[row["ts"] and row["ts"].date(), column].append(
                    row[column]
                )
    quantiles = collect_rows(statistics.approx_column_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(values_by_group)
    for day, column, pct, n, estimate in quantiles:
        group_values = values_by_group[day, column]
        assert n == len(group_values)
        assert estimate in group_values
        assert (
            sum(value < estimate for value in group_values) <= (pct + 0.5) * n / 100 + 1
        )
        assert (
            sum(value <= estimate for value in group_values)
            >= (pct - 0.5) * n / 100 - 1
        )


def test_uniformity_counts_unobserved_values_and_skips_out_of_range_values(sample):
    uniformity_df = measure_uniformity(
        sample, {"part": IntegerRange(1, 4), "number": IntegerRange(0, 9)}
    )
    assert_same_rows(
        uniformity_df, [("part", 4, 4, 2, 4.0), ("number", 10, 0, 0, None)]
    )


def test_independence_scores_range_from_independent_to_fully_dependent(spark):
    df = spark.range(60).selectExpr(
        "id % 2 a", "id % 3 b", "id % 6 c", "1 d", "int(NULL) e"
    )
    scores_df = (
        measure_independence(df, df.columns).filter("field_a = 'a'").drop("field_a")
    )
    assert_same_rows(
        scores_df,
        [
            ("b", 60, 2, 3, 0.0, 0.0),
            ("c", 60, 2, 6, 60.0, 1.0),
            ("d", 60, 2, 1, None, None),
        ]
        + [("e", 0, 0, 0, None, None)],
    )


def test_clock_anomalies_are_counted_per_shard(spark):
    ticks = [
        (0, expected.format_log_key(0)),
        (0, expected.format_log_key(0)),
        (3, expected.format_log_key(0)),
        (4, None),
    ]
    rows = [(1, *tick) for tick in ticks] + [(2, -(2**63), expected.format_log_key(0))]
    audit_df = audit_shard_clocks(
        create_literal_df(spark, rows, "shard_id int, seq bigint, log_key string")
    )
    assert_same_rows(
        audit_df.drop("first_ts", "last_ts"), [(1, 4, 1, 2, 1, 2), (2, 1, 0, 0, 0, 1)]
    )
