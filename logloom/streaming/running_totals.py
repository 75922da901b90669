"""Incrementally updated streaming aggregations.

No watermark is set, so late rows are always counted and results do not depend on arrival order.
State is stored per group, never per row, and in RocksDB rather than in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.clock import MINUTE, key_time, period_start, utc_day
from logloom.operators.statistics import compute_integer_totals
from logloom.operators.word_counts import count_words
from logloom.sources.versions import UpsertTable
from logloom.streaming.batches import start_streaming_upsert


class RunningWordCounts:
    """Running counts of the lowercased words in a stream's ``line`` column."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._table = UpsertTable(spark, base_dir, ["word"])

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        counts = count_words(lines, "line", lower_case=True)
        return start_streaming_upsert(counts, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return ``word, cnt`` as of the last committed micro-batch."""
        return self._table.read()


class RunningTraffic:
    """Running record, active shard and byte counts per event-time minute of a log stream."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._table = UpsertTable(spark, base_dir, ["minute_start", "shard_id"])

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Aggregate by minute and shard so that the distinct shard count is exact."""
        shard_stats = (
            records.withColumn(
                "minute_start", period_start(key_time(F.col("log_key")), MINUTE)
            )
            .filter(F.isnotnull("minute_start"))
            .groupBy("minute_start", "shard_id")
            .agg(
                F.count("*").alias("row_count"),
                F.sum(F.zeroifnull(F.octet_length("log_value"))).alias("value_bytes"),
            )
        )
        return start_streaming_upsert(shard_stats, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return ``minute_start, row_count, shard_count, value_bytes`` as of the last commit."""
        return (
            self._table.read()
            .groupBy("minute_start")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count("*").alias("shard_count"),
                F.sum("value_bytes").alias("value_bytes"),
            )
        )


class RunningDailyStats:
    """Running count, min, max and sum of integer columns per UTC day of a stream's ``ts``."""

    def __init__(self, spark: SparkSession, base_dir: str, columns: Sequence[str]):
        self._folder = base_dir
        self._columns = columns
        self._table = UpsertTable(spark, base_dir, ["day", "column_name"])

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        dated_records = records.withColumn("day", utc_day(F.col("ts")))
        stats = compute_integer_totals(dated_records, self._columns, ["day"])
        return start_streaming_upsert(stats, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return one row per ``day`` and ``column_name`` as of the last committed micro-batch."""
        return self._table.read()
