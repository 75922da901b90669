"""Explode counts into rows in parallel, even when the counts are heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import get_task_count

_CHUNK_ROWS = 8192


def _starts(first: Column, span: int, step: int) -> Column:
    last = F.least(first + span, F.col("_stop")) - 1
    return F.explode(F.sequence(first, last, F.lit(step).cast("bigint")))


def _split_into_chunks(df: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Split each range into blocks, then into chunks, to avoid materializing large arrays."""
    block_rows = _CHUNK_ROWS * _CHUNK_ROWS
    block_starts = F.explode(F.sequence(start, F.col("_stop") - 1, F.lit(block_rows)))
    return (
        df.withColumn("_stop", stop.cast("bigint"))
        .filter(F.col("_stop") > start)
        .withColumn("_block", block_starts)
        .withColumn("_chunk", _starts(F.col("_block"), block_rows, _CHUNK_ROWS))
    )


def _explode_chunks(chunks: DataFrame, index_col: str) -> DataFrame:
    exploded = chunks.withColumn(index_col, _starts(F.col("_chunk"), _CHUNK_ROWS, 1))
    return exploded.drop("_stop", "_block", "_chunk")


def explode_range(
    df: DataFrame, start: Column, stop: Column, index_col: str
) -> DataFrame:
    """Repeat each row for every ``index_col`` value in ``[start, stop)``, without a shuffle."""
    return _explode_chunks(_split_into_chunks(df, start, stop), index_col)


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 0 in ``index_col``.

    Only the chunks are shuffled. They are exploded into rows after repartitioning, so a large
    count is spread across tasks.
    """
    return _explode_chunks(
        _split_into_chunks(df, F.lit(0), count).repartition(
            get_task_count(df.sparkSession)
        ),
        index_col,
    )
