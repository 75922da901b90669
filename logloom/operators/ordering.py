"""Skew-resistant sorting, row numbering and lag/lead operators.

A window function sorts each group in a single task, which stalls when one dictionary, shard or
key holds much of the data. These operators split the sorted data into balanced ranges instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import integer_divide
from logloom.operators.joins import LookupTable, row_salt
from logloom.scratch import checkpoint

_BLOCK_ROWS = 4096


def sort_with_salting(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally, nulls first, with a salt so that equal keys can span multiple tasks."""
    return df.withColumn("_tie", row_salt(df)).orderBy(*order_by, "_tie").drop("_tie")


def get_output_partition(key: Column, num_outputs: int) -> Column:
    """Hash a key to one of ``num_outputs`` partitions; equal keys, including null, share one."""
    if num_outputs < 1:
        raise ValueError(f"The number of outputs must be positive, not {num_outputs}")
    return F.pmod(F.xxhash64(key), num_outputs).cast("int")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    by: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group and, optionally, the group size."""
    sorted_df = checkpoint(sort_with_salting(df, [*by, *order_by]))
    return number_presorted_rows(sorted_df, output_col, by=by, size_name=size_name)


def number_presorted_rows(
    sorted_df: DataFrame,
    output_col: str,
    *,
    by: Sequence[str] = (),
    stretches: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Number presorted rows per group. Requires stable partitions, such as a checkpoint's.

    A group's rows must form one contiguous segment per partition. A running sum of segment sizes
    converts local positions to row numbers within the group. If segments are out of order,
    as the splits of a file scan are, ``stretches`` names the columns to order them by.
    """
    if not (by or stretches or size_name) and sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    segment_keys = [*by, *stretches, "_range"]
    window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(window.orderBy(*stretches, "_range")) - F.col(
        "_rows"
    )
    size_cols = [F.sum("_rows").over(window).alias(size_name)] if size_name else []
    offsets = (
        indexed_df.groupBy(*segment_keys)
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
        .select(
            *segment_keys, (rows_before - F.col("_first")).alias(output_col), *size_cols
        )
    )
    joined_df = LookupTable(checkpoint(offsets), segment_keys, null_safe=True).attach(
        indexed_df
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_place")).drop(
        "_range", "_place"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, excluding the current row."""
    indexed_df = checkpoint(sort_with_salting(df, order_by)).withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    sums = indexed_df.groupBy("_range").agg(F.sum(value_col).alias(value_col))
    offset = F.sum(value_col).over(Window.orderBy("_range")) - F.col(value_col)
    offsets = LookupTable(
        checkpoint(sums.select("_range", offset.alias(output_col))), ["_range"]
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_place")
    ) - F.col(value_col)
    return (
        offsets.attach(indexed_df)
        .withColumn(output_col, F.col(output_col) + local_sum)
        .drop("_range", "_place")
    )


def with_neighbors(
    df: DataFrame, column: str, index_col: str, *, by: Sequence[str]
) -> DataFrame:
    """Add ``prev_<column>`` and ``next_<column>`` to rows numbered by ``number_rows``.

    The window is partitioned into blocks of consecutive rows. Boundary rows are replicated to the
    adjacent block so that lag and lead work across blocks.
    """
    prev_block, own_block, next_block = (
        integer_divide(F.col(index_col) + offset, _BLOCK_ROWS) for offset in (-1, 0, 1)
    )
    window = Window.partitionBy(*by, "_block").orderBy(index_col)
    neighbors = {
        f"prev_{column}": F.lag(column).over(window),
        f"next_{column}": F.lead(column).over(window),
    }
    return (
        df.withColumn("_block", F.explode(F.sequence(prev_block, next_block)))
        .withColumns(neighbors)
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )
