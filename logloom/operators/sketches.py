"""Sketches: single-pass, bounded-memory column summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import widen_to_decimal
from logloom.scratch import checkpoint
from logloom.session import get_task_count

# HyperLogLog with 2**14 registers: 8 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# Multiples of 1 / min_support that keep a frequent-items sketch's error within min_support / 4.
_TRACKED_ITEMS_FACTOR = 24
_REPORTED_ITEMS_FACTOR = 8


def heavy_hitters(df: DataFrame, value: Column, min_support: float) -> DataFrame:
    """Return ``item, estimate, total`` for values in at least a ``min_support`` fraction of rows.

    There are no false negatives, no value below half the threshold is reported, and the error is at
    most a quarter of the threshold. Only sketches are shuffled, and they are merged in parallel.
    """
    max_tracked = math.ceil(_TRACKED_ITEMS_FACTOR / min_support)
    top_k = math.ceil(_REPORTED_ITEMS_FACTOR / min_support)
    bucket = F.pmod(F.spark_partition_id(), get_task_count(df.sparkSession))
    buckets_df = checkpoint(
        df.select(bucket.alias("lane"), value.alias("item"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k(item, {top_k}, {max_tracked})").alias("leaders"),
            F.count("*").alias("row_count"),
        )
    )
    total_rows = buckets_df.agg(F.sum("row_count")).first()[0] or 0
    return (
        buckets_df.select(F.inline("leaders"))
        .groupBy("item")
        .agg(
            F.sum("count").alias("estimate"),
            F.lit(total_rows).cast("bigint").alias("total"),
        )
        .filter(F.col("estimate") >= 0.75 * min_support * total_rows)
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent checksum of the rows, including duplicates."""
    # xxhash64 skips nulls, so each column's null flag must be hashed too.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(widen_to_decimal(row_hash))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
