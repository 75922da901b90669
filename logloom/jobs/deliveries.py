"""Load a batch of requests into a partitioned table and report per-partition results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.traffic import aggregate_requests
from logloom.scratch import checkpoint
from logloom.sources.warehouse import CatalogTable


def join_partition_totals(table: CatalogTable, partition_info: DataFrame) -> DataFrame:
    """Compute the table's per-partition totals and left join ``partition_info`` to them."""
    keys = table.partition_keys
    keyed_info = partition_info.withColumn("_partition", F.struct(*keys)).drop(*keys)
    totals = aggregate_requests(table.read(), *keys)
    return totals.join(keyed_info, F.struct(*keys) == F.col("_partition"), "left")


def add_missing_partitions(table: CatalogTable, batch: DataFrame) -> DataFrame:
    """Add the batch's partitions to the table, skipping those that already exist.

    Each partition is reported as ``added``, ``skipped`` or ``kept``, with its ``skipped_rows``.
    """
    existed = F.col("existed")
    return join_partition_totals(
        table, table.add_partitions(batch, skip_existing=True)
    ).select(
        *table.partition_keys,
        F.when(existed, "skipped")
        .when(~existed, "added")
        .otherwise("kept")
        .alias("change_kind"),
        "row_count",
        F.when(existed, F.col("delivered_rows")).otherwise(0).alias("skipped_rows"),
    )


def apply_correction(table: CatalogTable, batch: DataFrame) -> DataFrame:
    """Overwrite the partitions present in a correction batch and report which were ``replaced``.

    The batch is deduplicated before it is written.
    """
    keys = table.partition_keys
    table.replace_partitions(batch.distinct())
    replaced_keys = batch.replace("", None, keys).select(
        *keys, F.lit(True).alias("replaced")
    )
    report = join_partition_totals(table, replaced_keys.distinct()).fillna(
        False, ["replaced"]
    )
    return report.select(*keys, "replaced", "row_count", "bytes_sent")


def merge_late_records(table: CatalogTable, batch: DataFrame) -> DataFrame:
    """Merge late or resent records without duplicates; report ``rows_before`` and ``inserted``."""
    keys = table.partition_keys
    counts_before = checkpoint(
        table.read().groupBy(*keys).agg(F.count("*").alias("rows_before"))
    )
    table.merge_new(batch, "record_id")
    inserted = (F.col("row_count") - F.col("rows_before")).alias("inserted")
    report = join_partition_totals(table, counts_before).fillna(0, ["rows_before"])
    return report.select(*keys, "rows_before", inserted, "row_count", "bytes_sent")
