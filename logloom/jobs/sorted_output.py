"""Write key/value records sorted by key, as one merged log or a fixed number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordering import get_output_partition, sort_with_salting
from logloom.scratch import checkpoint
from logloom.sources.text_files import (
    format_key_value_line,
    write_named_files,
    write_ordered_lines,
)


def write_merged(
    records: DataFrame,
    key: str,
    value: str,
    path: str,
    base_name: str = "part",
    *,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write records globally sorted by key, in file name order, and return them as written."""
    sorted_df = checkpoint(sort_with_salting(records, [key]))
    line = format_key_value_line(key, value)
    write_ordered_lines(
        sorted_df, line, path, base_name, single_file=single_file, replace=replace
    )
    return sorted_df


def part_file_name(output_no: Column, num_outputs: int) -> Column:
    """Build a part file name, zero-padded so that all ``num_outputs`` names sort numerically."""
    return F.concat(
        F.lit("part-"), F.lpad(output_no, max(5, len(str(num_outputs))), "0")
    )


def write_partitioned(
    records: DataFrame,
    key: str,
    value: str,
    path: str,
    num_outputs: int,
    *,
    replace: bool = False,
) -> DataFrame:
    """Partition by key and write one sorted ``part-<output_no>`` file per non-empty partition.

    Records with equal keys are sorted by value. Returns the records as written, with their
    ``output_no``.
    """
    partitioned_df = records.withColumn(
        "output_no", get_output_partition(F.col(key), num_outputs)
    )
    sorted_df = checkpoint(sort_with_salting(partitioned_df, ["output_no", key, value]))
    file_name = part_file_name(F.col("output_no"), num_outputs)
    write_named_files(
        sorted_df,
        format_key_value_line(key, value),
        path,
        file_name,
        None,
        replace=replace,
    )
    return sorted_df
