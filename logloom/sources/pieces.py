"""Write files with custom names by concatenating the part files written by many tasks.

Sorting, formatting and compression are distributed across the cluster. The single writer of each
output file only concatenates the finished part files, which every Hadoop codec supports.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logloom.session import session_setting, get_task_count
from logloom.shipping import ship_library
from logloom.sources.filesystem import (
    SUCCESS_MARKER,
    Folder,
    run_in_parallel,
    literal_path,
)
from logloom.sources.tables import create_literal_df
from logloom.sources.task_files import concatenate_files, write_chunks

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_BULK_FILE_THRESHOLD = 1024
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def assembled_folder(
    spark: SparkSession, path: str, *, replace: bool = False
) -> Iterator[tuple[Folder, str]]:
    """Yield a new output folder and a hidden staging path in it, then write the success marker."""
    folder = Folder(spark, path)
    if folder.exists():
        # An empty write lets Spark apply the save mode (fail or overwrite) as for any other output.
        empty_writer = create_literal_df(
            spark, [], "piece string, line string"
        ).write.partitionBy("piece")
        empty_writer.option(_SUCCESS_MARKER_CONF, False).option(
            "partitionOverwriteMode", "static"
        )
        empty_writer.mode("overwrite" if replace else "errorifexists").text(path)
    with folder.temporary_child("_pieces") as staging_folder:
        yield folder, f"{staging_folder.path}/lines"
    folder.write_text(SUCCESS_MARKER)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bool, pa.Buffer]]:
    """Yield the file name, gzip flag and joined text for each run of same-file rows in a batch."""
    for batch in filter(len, batches):
        name_runs = pc.run_end_encode(batch["name"])
        offsets = pa.array([0, *name_runs.run_ends.to_pylist()], pa.int32())
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast("binary")), b""
        )
        gzip_flags = batch["gzip"].take(offsets[:-1]).to_pylist()
        yield from zip(
            name_runs.values.to_pylist(),
            gzip_flags,
            (chunk.as_buffer() for chunk in chunks),
        )


def write_files_in_place(
    df: DataFrame, line: Column, file_name: Column, gzip: Column, folder: Folder
) -> None:
    """Write each line directly to its ``file_name``, relative to ``folder``.

    The rows of a file must be contiguous within one partition. Each task publishes its own files,
    so the driver does not have to commit or list them individually.
    """
    output_path = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_count = 0
        for (relative_path, compressed), chunks in groupby(
            _iter_file_chunks(batches), itemgetter(0, 1)
        ):
            write_chunks(
                map(itemgetter(2), chunks),
                f"{output_path}/{relative_path}",
                gzip=compressed,
            )
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    ship_library(df.sparkSession)
    lines_df = df.select(file_name, gzip, F.concat(line, F.lit("\n"))).toDF(
        "name", "gzip", "text"
    )
    lines_df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def list_part_files(spark: SparkSession, path: str, group_key: Column) -> DataFrame:
    """List the part files under a folder as one ordered ``pieces`` array per ``group_key``.

    ``group_key`` is an expression over the listing's ``path`` column.
    """
    task_index, file_index = (
        F.regexp_extract("path", r"/part-(\d+)-[^/]*c(\d+)\.txt[^/]*$", n).cast("int")
        for n in (1, 2)
    )
    sorted_paths = F.sort_array(
        F.collect_list(F.struct(task_index, file_index, "path"))
    )["path"]
    with session_setting(spark, _LISTING_PARALLELISM_CONF, str(get_task_count(spark))):
        listing_df = spark.read.load(
            literal_path(path), "binaryFile", recursiveFileLookup=True
        )
    return listing_df.groupBy(group_key).agg(sorted_paths.alias("pieces"))


def distribute_to_writers(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Create a DataFrame from ``pieces, name`` rows, with one partition per output file."""
    indexed_rows = ((writer_id, *file) for writer_id, file in enumerate(files))
    files_df = create_literal_df(
        spark, indexed_rows, "writer int, pieces array<string>, name string"
    )
    return files_df.repartitionById(len(files), "writer")


def _concat_on_executors(files_df: DataFrame, output_path: str) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                concatenate_files(file["pieces"], f"{output_path}/{file['name']}")
            yield batch.select(["name"])

    ship_library(files_df.sparkSession)
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def concat_part_files_in_bulk(files_df: DataFrame, folder: Folder) -> None:
    """Like ``concat_part_files``, but spread any number of output files evenly across tasks."""
    if folder.can_link_files():
        run_in_parallel(
            folder.link_files, files_df.select("pieces", "name").toLocalIterator()
        )
    else:
        _concat_on_executors(
            files_df.repartition(get_task_count(files_df.sparkSession)), folder.path
        )


def concat_part_files(files_df: DataFrame, folder: Folder) -> None:
    """Concatenate each row's ``pieces`` into the file ``name``, relative to ``folder``.

    A single part file is just renamed. Every other output file gets its own task, unless the
    number of files exceeds the bulk threshold.
    """
    files = files_df.select("pieces", "name").take(_BULK_FILE_THRESHOLD + 1)
    if len(files) > _BULK_FILE_THRESHOLD or folder.can_link_files():
        concat_part_files_in_bulk(files_df, folder)
        return
    run_in_parallel(
        folder.link_files, (file for file in files if len(file.pieces) <= 1)
    )
    if multipart_files := [file for file in files if len(file.pieces) > 1]:
        _concat_on_executors(
            distribute_to_writers(files_df.sparkSession, multipart_files), folder.path
        )
