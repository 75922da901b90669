"""Distribute a run's rows across shards, each with a clock that advances one second per row.

Shards are logical labels assigned round-robin. Row numbers are therefore already in time order,
merging needs no sort, and parallelism does not depend on the number of shards.
"""

from __future__ import annotations

from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import DEFAULT_START, log_key, tick_time
from logloom.functions.numbers import integer_divide
from logloom.operators.expansion import repeat_rows
from logloom.operators.ordering import number_rows

_MAX_ROWS_PER_TASK = 2_000_000


class RemainderPolicy(StrEnum):
    """How to handle leftover rows when the total does not divide evenly among the shards."""

    LAST = "last"
    DROP = "drop"

    def row_count(
        self, total_rows: Column | int, num_shards: Column | int
    ) -> Column | int:
        """Return how many of the requested rows are generated under this policy."""
        return (
            total_rows
            if self is RemainderPolicy.LAST
            else total_rows - total_rows % num_shards
        )


def generate_row_numbers(
    spark: SparkSession,
    row_range: range,
    output_col: str,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Generate consecutive ascending row numbers in partitions of bounded size."""
    max_rows = rows_per_task or _MAX_ROWS_PER_TASK
    num_tasks = max(
        spark.sparkContext.defaultParallelism, -(-len(row_range) // max_rows)
    )
    return spark.range(row_range.start, row_range.stop, numPartitions=num_tasks).toDF(
        output_col
    )


def with_shard_clock(
    df: DataFrame, total_rows: Column, num_shards: Column, start: Column
) -> DataFrame:
    """Add ``shard, seq, ts`` for each ``row_no`` of a run."""
    row_no = F.col("row_no")
    active_shards = F.when(total_rows < num_shards, 1).otherwise(num_shards)
    rows_per_shard = integer_divide(total_rows, active_shards)
    is_round_robin = row_no < rows_per_shard * active_shards
    shard = F.when(is_round_robin, row_no % active_shards).otherwise(active_shards - 1)
    seq = F.when(is_round_robin, integer_divide(row_no, active_shards)).otherwise(
        row_no - rows_per_shard * (active_shards - 1)
    )
    return df.withColumns({"shard": shard, "seq": seq, "ts": tick_time(start, seq)})


def generate_shard_rows(
    spark: SparkSession,
    total_rows: int,
    num_shards: int,
    remainder: RemainderPolicy = RemainderPolicy.LAST,
    start: datetime = DEFAULT_START,
    *,
    part: slice = slice(None),
    rows_per_task: int | None = None,
) -> DataFrame:
    """Generate ``row_no, shard, seq, ts`` in time order for a run or its ``part`` slice.

    Under ``RemainderPolicy.LAST``, a run with fewer rows than shards uses only shard 0.
    """
    if total_rows < 0 or num_shards < 1:
        raise ValueError(f"Cannot divide {total_rows} rows among {num_shards} shards")
    row_range = range(RemainderPolicy(remainder).row_count(total_rows, num_shards))[
        part
    ]
    rows_df = generate_row_numbers(spark, row_range, "row_no", rows_per_task)
    return with_shard_clock(rows_df, F.lit(total_rows), F.lit(num_shards), F.lit(start))


def expand_runs(
    runs: DataFrame,
    total_col: str,
    shards_col: str,
    start_col: str,
    remainder: RemainderPolicy,
) -> DataFrame:
    """Expand each run like ``generate_shard_rows``, reading its parameters from the given columns."""
    row_count = RemainderPolicy(remainder).row_count(
        F.col(total_col), F.col(shards_col)
    )
    rows_df = repeat_rows(runs, row_count, "row_no")
    return with_shard_clock(
        rows_df, F.col(total_col), F.col(shards_col), F.col(start_col)
    )


def reassign_timestamps(
    records: DataFrame, start: datetime = DEFAULT_START
) -> DataFrame:
    """Assign new consecutive timestamps within each shard, so that a log can be replayed."""
    numbered_df = number_rows(
        records.drop("log_key"), ["seq", "log_value"], "tick", by=["shard_id"]
    )
    ts = tick_time(start, F.col("tick"))
    return numbered_df.withColumns({"ts": ts, "log_key": log_key(ts)})
