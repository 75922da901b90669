"""Read and write folders of text files: plain or compressed, partitioned, or with custom names.

Every writer fails on an existing folder unless ``replace`` is set, and writes the ``_SUCCESS``
marker as its final step.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import is_full_match, percent_decode
from logloom.operators.ordering import number_presorted_rows, sort_with_salting
from logloom.scratch import pin_partitions
from logloom.sources.codecs import find_codec
from logloom.sources.filesystem import Folder, run_in_parallel, literal_path
from logloom.sources.pieces import assembled_folder, concat_part_files, list_part_files
from logloom.sources.tables import create_literal_df

_VISIBLE_NAME_PATTERN = r"[^_./][^/]*"
_INVALID_NAME_MESSAGE = " is not the name of a file that Spark would read"


def format_key_value_line(
    key: Column | str, value: Column | str, separator: str = "\t"
) -> Column:
    """Join key and value with ``separator``, unquoted. Omit the separator if either is null."""
    return F.when(
        F.isnotnull(key) | F.isnotnull(value), F.concat_ws(separator, key, value)
    )


def _get_file_name() -> Column:
    return percent_decode(F.col("_metadata.file_name")).alias("file_name")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or compressed files as ``file_name, line``, splitting on LF, CR or CRLF."""
    return spark.read.text(paths).select(_get_file_name(), F.col("value").alias("line"))


def number_lines(
    scan_df: DataFrame,
    group_exprs: Mapping[str, Column],
    sort_exprs: Mapping[str, Column],
) -> DataFrame:
    """Number a text scan's lines per group. Return the group columns, ``line_no`` and ``line``.

    Files are ordered by ``sort_exprs``, then by name. One scan counts the lines in each split and
    a second numbers them, so no lines are copied or shuffled.
    """
    position_exprs = {
        **group_exprs,
        **sort_exprs,
        "_file": _get_file_name(),
        "_split": F.col("_metadata.file_block_start"),
    }
    position_cols = (expr.alias(name) for name, expr in position_exprs.items())
    lines_df = pin_partitions(
        scan_df.select(*position_cols, F.col("value").cast("binary"))
    )
    numbered_df = number_presorted_rows(
        lines_df,
        "line_no",
        by=list(group_exprs),
        stretches=list(position_exprs)[len(group_exprs) :],
    )
    return numbered_df.select(
        *group_exprs, "line_no", F.col("value").cast("string").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, *, per_file: bool, separator: str | None = None
) -> DataFrame:
    """Read ``line_no, line``, numbered from 0 per ``file_name`` or across files in name order."""
    group_exprs = {"file_name": _get_file_name()} if per_file else {}
    return number_lines(spark.read.text(path, lineSep=separator), group_exprs, {})


def read_routed_lines(spark: SparkSession, path: str, *routes: str) -> DataFrame:
    """Read every ``line`` in ``<route>=<value>`` partitions, with each route as a string column."""
    schema = ", ".join(f"{column} string" for column in (*routes, "line"))
    if not Folder(spark, path).names():
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).text(path).select(*routes, "line")


def _build_text_writer(
    df: DataFrame,
    line: Column,
    partition_cols: Sequence[str],
    compression: bool | str,
    replace: bool,
) -> DataFrameWriter:
    lines_df = df.select(*partition_cols, line.alias("_line")).filter(
        F.col("_line").isNotNull()
    )
    return (
        lines_df.write.mode("overwrite" if replace else "errorifexists")
        .option("compression", find_codec(df.sparkSession, compression).option)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
    )


def _list_sorted_part_files(folder: Folder) -> list[str]:
    """List part files by task index, then file index. Sorting by name only works up to 99999."""

    def parse_indices(file_name: str) -> list[int]:
        return [
            int(index)
            for index in re.match(r"part-(\d+)-.*c(\d+)\.txt", file_name).groups()
        ]

    return sorted(folder.names(), key=parse_indices)


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    *,
    compression: bool | str = False,
    replace: bool = False,
    routes: Mapping[str, Column] | None = None,
) -> None:
    """Write one line per row, skipping rows where ``line`` is null.

    ``routes`` maps names to expressions that partition the output into ``<name>=<value>`` folders.
    There is no shuffle, so a skewed output partition is still written by every task.
    """
    routed_df = df.withColumns(routes) if routes else df
    _build_text_writer(routed_df, line, list(routes or {}), compression, replace).text(
        path
    )


def write_named_files(
    df: DataFrame,
    line: Column,
    path: str,
    file_name: Column,
    sort_cols: Sequence[str] | None,
    *,
    required: DataFrame | None = None,
    compression: bool | str = False,
    replace: bool = False,
    line_sep: str = "\n",
) -> None:
    """Write each row to its ``file_name``, ordered by ``sort_cols`` or, if None, in input order.

    Sorting and writing are distributed across all tasks, however large a single file is.
    ``required`` is a single-column DataFrame of file names to create even if they receive no rows.
    """
    spark = df.sparkSession
    named_df = df.withColumn("_file", F.concat(F.lit("-"), file_name))
    extension = find_codec(spark, compression).extension
    if sort_cols is None:
        # Spark groups each task's rows by file before writing, so preserve their order explicitly.
        indexed_df = named_df.withColumn("_place", F.monotonically_increasing_id())
        sorted_df = indexed_df.sortWithinPartitions("_file", "_place")
    else:
        sorted_df = sort_with_salting(named_df, ["_file", *sort_cols])
    with assembled_folder(spark, path, replace=replace) as (folder, staging_path):
        _build_text_writer(sorted_df, line, ["_file"], compression, False).text(
            staging_path, lineSep=line_sep
        )
        output_name = percent_decode(
            F.regexp_extract("path", "/_file=-([^/]*)/[^/]*$", 1)
        )
        files_df = list_part_files(spark, staging_path, output_name.alias("name"))
        if required is not None:
            files_df = files_df.join(required.toDF("name"), "name", "full")
        validated_name = F.when(
            is_full_match(F.col("name"), _VISIBLE_NAME_PATTERN),
            F.concat("name", F.lit(extension)),
        ).otherwise(
            F.raise_error(F.concat(F.quote("name"), F.lit(_INVALID_NAME_MESSAGE)))
        )
        output_exprs = {
            "name": validated_name,
            "pieces": F.coalesce("pieces", F.array()),
        }
        concat_part_files(files_df.withColumns(output_exprs), folder)


@dataclass(frozen=True)
class FileNames:
    """Output naming scheme: ``<base_name>-00000``, ``-00001``, etc., or a single ``base_name``."""

    base_name: str
    single_file: bool = False
    compression: bool | str = False

    def __post_init__(self) -> None:
        if not re.fullmatch(_VISIBLE_NAME_PATTERN, self.base_name):
            raise ValueError(repr(self.base_name) + _INVALID_NAME_MESSAGE)

    def publish(
        self, spark: SparkSession, staging_folder: Folder, output_folder: Folder
    ) -> None:
        """Move part files from ``staging_folder`` to ``output_folder``, preserving their order."""
        extension = find_codec(spark, self.compression).extension
        part_paths = [
            f"{staging_folder.path}/{name}"
            for name in _list_sorted_part_files(staging_folder)
        ]
        if self.single_file:
            # The first task writes a part file even with no rows, which lz4 would treat as EOF.
            if (
                part_paths[1:]
                and read_lines(spark, literal_path(part_paths[0])).isEmpty()
            ):
                del part_paths[0]
            file_rows = [(self.base_name + extension, part_paths)]
            concat_part_files(
                create_literal_df(
                    spark, file_rows, "name string, pieces array<string>"
                ),
                output_folder,
            )
        else:
            num_digits = max(5, len(str(len(part_paths))))
            output_names = (
                f"{self.base_name}-{part_no:0{num_digits}d}{extension}"
                for part_no in count()
            )
            run_in_parallel(
                output_folder.link_files,
                zip([[path] for path in part_paths] or [[]], output_names),
            )


def write_ordered_lines(
    df: DataFrame,
    line: Column,
    path: str,
    base_name: str,
    *,
    single_file: bool = False,
    compression: bool | str = False,
    replace: bool = False,
) -> None:
    """Write rows in input order to files named by ``FileNames``, without a shuffle or sort."""
    spark = df.sparkSession
    file_names = FileNames(base_name, single_file, compression)
    writer = _build_text_writer(df, line, [], compression, False)
    with assembled_folder(spark, path, replace=replace) as (folder, staging_path):
        writer.text(staging_path)
        file_names.publish(spark, Folder(spark, staging_path), folder)
