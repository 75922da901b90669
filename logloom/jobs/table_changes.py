"""Rename partition values in a populated table and report per-partition results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logloom.jobs.deliveries import join_partition_totals
from logloom.sources.warehouse import CatalogTable


def rename_partition_values(
    table: CatalogTable, key: str, value_mapping: Mapping
) -> DataFrame:
    """Rename values of partition column ``key`` using an old-to-new mapping (None matches null).

    Each resulting partition is reported with its ``old_<key>`` and its ``change_kind``:
    ``renamed``, ``refused`` (the target partition already exists) or ``kept``.
    """
    keys = table.partition_keys
    partitions = table.partitions()
    if key not in keys:
        raise ValueError(f"{table.name} has only the partition keys {keys}")
    old_col = f"old_{key}"
    new_col = f"new_{key}"
    data_type = partitions.schema[key].dataType
    old_values, new_values = (
        F.array(*map(F.lit, values)).cast(ArrayType(data_type))
        for values in (value_mapping, value_mapping.values())
    )
    candidates = partitions.select(
        *keys, F.inline(F.arrays_zip(old_values, new_values)).alias(old_col, new_col)
    )
    results = table.rename_partitions(candidates.filter(F.equal_null(key, old_col)))
    renamed = F.col("renamed")
    updated = results.withColumn(
        key, F.when(renamed, F.col(new_col)).otherwise(F.col(key))
    )
    return join_partition_totals(table, updated).select(
        *keys,
        F.when(renamed, F.col(old_col)).otherwise(F.col(key)).alias(old_col),
        F.when(renamed, "renamed")
        .when(~renamed, "refused")
        .otherwise("kept")
        .alias("change_kind"),
        "row_count",
        "bytes_sent",
    )
