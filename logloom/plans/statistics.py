"""Table-level and partition-level column statistics for access records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.statistics import estimate_column_quantiles, compute_column_stats
from logloom.plans.warehouse import PARTITION_KEYS, read_requests
from logloom.scratch import new_scratch_path
from logloom.sources.statistics_store import StatisticsStore
from logloom.sources.tables import read_table
from logloom.sources.versions import UpsertTable

PROFILED_COLUMNS = (
    "remote_ip",
    "url",
    "remote_user",
    "status",
    "duration_ms",
    "bytes_sent",
)


def _upsert_stats(
    stats: DataFrame, partition_cols: Sequence[str], output: str | None
) -> DataFrame:
    """Upsert statistics keyed by partition and column name, and return the full table."""
    spark = stats.sparkSession
    table = UpsertTable(
        spark,
        output or new_scratch_path(spark, "statistics"),
        [*partition_cols, "column_name"],
    )
    table.upsert(stats)
    return table.read()


def table_column_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Compute and store exact statistics for ``columns`` (all columns by default)."""
    records = read_table(spark, data_dir, "access_records", spread=True)
    return _upsert_stats(
        compute_column_stats(records, columns or records.columns), [], output
    )


def partition_column_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = PROFILED_COLUMNS,
) -> DataFrame:
    """Compute and store exact statistics for each day and protocol."""
    stats = compute_column_stats(
        read_requests(spark, data_dir, spread=True), columns, PARTITION_KEYS
    )
    return _upsert_stats(stats, PARTITION_KEYS, output)


def partition_stats_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: tuple[date, date] = (date(2024, 1, 3), date(2024, 1, 12)),
) -> DataFrame:
    """Store daily statistics, then merge them over a date range without rescanning the data."""
    store = StatisticsStore(spark, output or new_scratch_path(spark, "statistics"))
    store.refresh(
        read_requests(spark, data_dir, spread=True), ["day"], PROFILED_COLUMNS
    )
    return store.merged(PROFILED_COLUMNS, F.col("day").between(*days)).select(
        *(
            "column_name",
            "partition_count",
            "row_count",
            "null_count",
            "min_number",
            "max_number",
        ),
        *("avg_length", "max_length", "distinct_estimate"),
    )


def merged_line_extremes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    return_flags: Sequence[str] = ("A", "R"),
) -> DataFrame:
    """Profile ``lineitem`` by flag and status, and merge exact, typed stats for ``return_flags``."""
    store = StatisticsStore(spark, output or new_scratch_path(spark, "statistics"))
    line_items = read_table(spark, data_dir, "lineitem", spread=True)
    store.refresh(line_items, ["l_returnflag", "l_linestatus"], line_items.columns)
    return store.merged(where=F.col("l_returnflag").isin(*return_flags)).drop(
        "distinct_estimate"
    )


def approx_column_quantiles(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("duration_ms", "response_bytes", "bytes_sent"),
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate daily quantiles of numeric columns to help choose range boundaries."""
    return estimate_column_quantiles(
        read_requests(spark, data_dir), columns, percentiles, ["day"]
    )
