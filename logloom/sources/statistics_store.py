"""Store per-partition table statistics that can be merged across any subset of partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from logloom.operators.statistics import (
    merge_stats,
    compute_mergeable_stats,
    require_columns,
    with_typed_min_max,
)
from logloom.scratch import materialize
from logloom.sources.tables import create_literal_df
from logloom.sources.versions import UpsertTable

# Placeholder partition key for unpartitioned tables.
_WHOLE_TABLE = "whole_table"


class StatisticsStore:
    """An atomically updated folder of statistics, a few kilobytes per partition and column.

    Reads and merges never scan the source table. A row with a null partition records a column's
    type, and a row with null counts is a tombstone for a deleted partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = UpsertTable(spark, path, ["partition", "column_name"])

    def refresh(
        self,
        df: DataFrame,
        partition_keys: Sequence[str],
        columns: Sequence[str] = (),
        where: Column | str = "true",
    ) -> None:
        """Profile ``columns`` (default: all non-key columns) in the partitions matching ``where``.

        Replaces all existing statistics for these columns and partitions, including partitions
        that are now empty. A single scan covers all columns and reads only matching partitions.
        """
        columns = list(dict.fromkeys(columns or df.drop(*partition_keys).columns))
        stats_df = compute_mergeable_stats(df.filter(where), columns, partition_keys)
        types = [(name, df.schema[name].dataType.simpleString()) for name in columns]
        types_df = create_literal_df(
            self._spark, types, "column_name string, data_type string"
        )
        partition = F.struct(*(partition_keys or [F.lit(True).alias(_WHOLE_TABLE)]))
        updates_df = stats_df.withColumn("partition", partition).drop(*partition_keys)
        if self._rows.versions.committed():
            updates_df = materialize(updates_df)
            existing_df = self._stored(where).filter(F.col("column_name").isin(columns))
            key_cols = ["partition", "column_name"]
            updates_df = updates_df.unionByName(
                existing_df.select(key_cols).subtract(updates_df.select(key_cols)), True
            )
        self._rows.upsert(
            updates_df.unionByName(types_df.coalesce(1), allowMissingColumns=True)
        )

    def _stored(self, where: Column | str) -> DataFrame:
        stats_df = self._rows.read().filter(F.col("row_count") > 0)
        return stats_df.select("partition.*", "*").filter(where)

    def column_types(self, columns: Sequence[str] = ()) -> dict[str, DataType]:
        """Return the types of ``columns`` (default: all profiled). Raise if one is not profiled."""
        types_df = (
            self._rows.read()
            .filter(F.isnull("partition"))
            .select("column_name", "data_type")
        )
        known_types = dict(sorted(types_df.collect()))
        require_columns(columns, known_types)
        return {
            name: DataType.fromDDL(known_types[name]) for name in columns or known_types
        }

    def _combined(
        self, columns: Sequence[str], where: Column | str, *, apart: bool
    ) -> DataFrame:
        types = self.column_types(columns)
        stats_df = self._stored(where).filter(F.col("column_name").isin(list(types)))
        for name, stored_type in (
            stats_df.select("column_name", "data_type").distinct().collect()
        ):
            if stored_type != types[name].simpleString():
                raise ValueError(
                    f"Some statistics are of an earlier type of {name}: {stored_type}"
                )
        group_cols = stats_df.schema["partition"].dataType.names if apart else []
        return with_typed_min_max(
            merge_stats(stats_df, list(types), group_cols), types
        ).drop(_WHOLE_TABLE)

    def by_partition(
        self, columns: Sequence[str] = (), where: Column | str = "true"
    ) -> DataFrame:
        """Return the same statistics as ``merged`` for each partition, with its partition keys."""
        return self._combined(columns, where, apart=True)

    def merged(
        self, columns: Sequence[str] = (), where: Column | str = "true"
    ) -> DataFrame:
        """Return one row per column, merged across the partitions whose keys match ``where``.

        Counts, lengths and typed min/max are exact, and ``distinct_estimate`` is within about 1%.
        Raises ``ValueError`` if a matching partition was last profiled with another column type.
        """
        return self._combined(columns, where, apart=False)
