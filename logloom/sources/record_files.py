"""Read and write multiline records as text files, with record boundaries in sidecar files.

The data stays plain text with a line feed after each record, so any tool can read it. For every
line feed embedded in a record, the writing task adds the record number to its own hidden sidecar
file. Readers therefore never have to infer from a line's content whether it starts a record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import percent_decode
from logloom.operators.joins import LookupTable
from logloom.operators.ordering import number_rows
from logloom.scratch import materialize
from logloom.session import session_setting
from logloom.sources.codecs import find_codec
from logloom.sources.filesystem import SUCCESS_MARKER, Folder, literal_path
from logloom.sources.pieces import assembled_folder
from logloom.sources.tables import create_literal_df
from logloom.sources.text_files import FileNames, number_lines, write_lines

_LINE_BREAKS_PATH = "_bounds/breaks"
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 256


@contextmanager
def _write_framed_records(
    records_df: DataFrame,
    partition_cols: Sequence[str],
    path: str,
    compression: bool | str,
    replace: bool,
) -> Iterator[tuple[Folder, Folder]]:
    """Write ``_text`` and its sidecar files in one pass. Yield the output and part file folders."""
    spark = records_df.sparkSession
    text = F.col("_text")
    codec = find_codec(spark, compression).option
    line_feed_count = F.when(
        text.contains("\n"), F.regexp_count(text, F.lit("\n"))
    ).otherwise(0)
    break_markers = F.array_repeat(F.col("_number").cast("string"), line_feed_count)
    lines = F.array_prepend(break_markers, F.coalesce(text, F.lit("")))
    exploded_df = records_df.select(
        *partition_cols, F.posexplode(lines).alias("_place", "_text")
    )
    partition_exprs = {
        "is_break": F.col("_place") > 0,
        **{name: F.col(name) for name in partition_cols},
    }
    with assembled_folder(spark, path, replace=replace) as (folder, staging_path):
        # Concurrent writers keep a file open per output partition, so Spark can skip the sort.
        with session_setting(spark, _CONCURRENT_WRITERS_CONF, str(_MAX_OPEN_FILES)):
            write_lines(
                exploded_df,
                text,
                staging_path,
                compression=codec,
                routes=partition_exprs,
            )
        staging_folder = Folder(spark, staging_path)
        if staging_folder.exists("is_break=true"):
            folder.link_files(
                [f"{staging_folder.path}/is_break=true"], _LINE_BREAKS_PATH
            )
        yield folder, Folder(spark, f"{staging_path}/is_break=false")


def write_records(
    df: DataFrame,
    number: Column,
    text: Column,
    path: str,
    file_names: FileNames,
    *,
    replace: bool = False,
) -> None:
    """Write records already sorted by ``number``, which must be consecutive from 0.

    No shuffle or sort is performed. Null text is written as an empty string.
    """
    records_df = df.select(number.alias("_number"), text.alias("_text"))
    with _write_framed_records(
        records_df, [], path, file_names.compression, replace
    ) as (folder, parts_folder):
        file_names.publish(df.sparkSession, parts_folder, folder)


def write_increment(
    df: DataFrame,
    partition_col: str,
    number: Column,
    text: Column,
    path: str,
    part_no: int,
    *,
    compression: bool | str = False,
) -> None:
    """Write the next increment of several logs to ``part=<part_no>/<partition_col>=<value>``.

    ``number`` is the record's index within its log across all increments, and must increase from
    one DataFrame partition to the next. Output of an earlier attempt at this increment is replaced.
    """
    records_df = df.select(partition_col, number.alias("_number"), text.alias("_text"))
    sorted_df = records_df.sortWithinPartitions(partition_col, "_number")
    increment_path = f"{path}/part={part_no}"
    with _write_framed_records(
        sorted_df, [partition_col], increment_path, compression, replace=True
    ) as (folder, parts_folder):
        for name in parts_folder.names():
            folder.link_files([f"{parts_folder.path}/{name}"], name)


def has_increment(folder: Folder, part_no: int) -> bool:
    """Return whether ``write_increment`` has committed the given increment."""
    return folder.exists(f"part={part_no}/{SUCCESS_MARKER}")


def _reassemble_records(
    lines_df: DataFrame, breaks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Rebuild multiline records by appending continuation lines to each record's first line.

    The line after break ``k`` is preceded by ``k`` continuation lines and ``record_no + 1`` first
    lines, which determines its line number.
    """
    record_no = F.col("line").cast("bigint")
    line_no = record_no + F.col("line_no") + 1
    markers_df = materialize(
        breaks_df.select(
            *group_cols, record_no.alias("record_no"), line_no.alias("line_no")
        )
    )
    marked_df = LookupTable(markers_df, [*group_cols, "line_no"]).attach(
        lines_df.select(*group_cols, "line_no", "line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    continuation_groups = marked_df.filter(F.isnotnull("record_no")).groupBy(
        *group_cols, "record_no"
    )
    continuations_df = materialize(
        continuation_groups.agg(F.array_join(sorted_lines, "\n").alias("rest"))
    )
    first_lines_df = marked_df.filter(F.isnull("record_no")).drop("record_no")
    numbered_df = number_rows(first_lines_df, ["line_no"], "record_no", by=group_cols)
    joined_df = LookupTable(continuations_df, [*group_cols, "record_no"]).attach(
        numbered_df
    )
    return joined_df.select(
        *group_cols, "record_no", F.concat_ws("\n", "line", "rest").alias("record")
    )


def _read(
    spark: SparkSession,
    folder_paths: Sequence[str],
    number: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    def read_lines_recursively(paths: Sequence[str]) -> DataFrame:
        escaped_paths = list(map(literal_path, paths))
        return number(
            spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
        )

    lines_df = read_lines_recursively(folder_paths)
    if sidecar_paths := [
        f"{path}/{_LINE_BREAKS_PATH}"
        for path in folder_paths
        if Folder(spark, path).exists(_LINE_BREAKS_PATH)
    ]:
        return _reassemble_records(
            lines_df, read_lines_recursively(sidecar_paths), group_cols
        )
    return lines_df.select(*group_cols, "line_no", "line").toDF(
        *group_cols, "record_no", "record"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read back exactly the rows passed to ``write_records`` as ``record_no, record``.

    If no record contains a line feed, lines are numbered in place. Otherwise one sort is needed.
    """
    return _read(spark, [path], lambda scan_df: number_lines(scan_df, {}, {}))


def read_increments(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Read ``<partition_col>, record_no, record``, stopping at the first uncommitted increment."""
    folder, increment_paths = Folder(spark, path), []
    while has_increment(folder, len(increment_paths)):
        increment_paths.append(f"{path}/part={len(increment_paths)}")
    if not increment_paths:
        return create_literal_df(
            spark, [], f"{partition_col} string, record_no bigint, record string"
        )

    def extract_partition_value(name: str) -> Column:
        return F.regexp_extract("_metadata.file_path", f".*/{name}=([^/]*)/", 1)

    group_exprs = {
        partition_col: percent_decode(
            percent_decode(extract_partition_value(partition_col))
        )
    }
    sort_exprs = {"part": extract_partition_value("part").cast("int")}
    return _read(
        spark,
        increment_paths,
        lambda scan_df: number_lines(scan_df, group_exprs, sort_exprs),
        [partition_col],
    )
