"""Read Parquet tables by name and create small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.sources.filesystem import Folder

_MIN_BYTES_PER_TASK = 32 << 10
_MIN_BYTES_PER_SPLIT = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    A row group is read by a single task, so a table with few row groups leaves most cores idle.
    ``spread`` repartitions such a table across the cores, for expensive per-row work. Tables that
    already scan with enough parallelism are never shuffled.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if not spread or len(files := df.inputFiles()) * 2 > num_cores:
        return df
    folder = Folder(spark, data_dir)
    size_bytes = folder.size(f"{name}.parquet")
    scan_parallelism = min(
        sum(map(folder.row_groups, files)),
        len(files) + size_bytes // _MIN_BYTES_PER_SPLIT,
    )
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if not 0 < scan_parallelism * 2 <= num_partitions:
        return df
    # Row IDs from a scan are deterministic across attempts, so this is retry-safe without a sort.
    return df.repartition(num_partitions, F.monotonically_increasing_id())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of literal rows. Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct_type.names), struct_type
    )


def evaluate_constant(spark: SparkSession, expr: Column) -> Any:
    """Evaluate an expression that references no columns."""
    return spark.sql("VALUES (0)").select(expr).first()[0]
