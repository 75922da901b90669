"""Pipelines that write, merge, audit, re-timestamp and load sharded key/value log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import extract_key_date
from logloom.jobs.log_load import LogTable
from logloom.jobs.sorted_output import write_merged, write_partitioned
from logloom.operators.log_quality import audit_shard_clocks
from logloom.operators.ordering import number_presorted_rows, number_rows
from logloom.operators.shards import reassign_timestamps
from logloom.operators.word_counts import count_line_copies
from logloom.scratch import new_scratch_path
from logloom.sources.record_files import read_records, write_records
from logloom.sources.tables import read_table
from logloom.sources.text_files import (
    FileNames,
    format_key_value_line,
    read_lines,
    read_numbered_lines,
    read_routed_lines,
    write_lines,
    write_named_files,
)


def _records(spark: SparkSession, data_dir: str, *, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "shard_records", spread=spread)


def _extract_key_date() -> Column:
    return F.coalesce(extract_key_date(F.col("log_key")), F.lit("other"))


def kv_text_write(
    spark: SparkSession, data_dir: str, output: str | None = None, separator: str = "\t"
) -> DataFrame:
    """Write records as text, overwriting existing output, and count occurrences of each line."""
    output = output or new_scratch_path(spark, "text")
    line = format_key_value_line("log_key", "log_value", separator)
    write_lines(_records(spark, data_dir), line, output, replace=True)
    return count_line_copies(read_lines(spark, output))


def kv_routed_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records as text partitioned by key date, and count line occurrences per partition."""
    output = output or new_scratch_path(spark, "routed")
    line = format_key_value_line("log_key", "log_value")
    write_lines(
        _records(spark, data_dir), line, output, routes={"route": _extract_key_date()}
    )
    return count_line_copies(read_routed_lines(spark, output, "route"), "route")


def kv_compressed_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records with gzip (the default) and bzip2, and count line occurrences per codec."""
    output = output or new_scratch_path(spark, "compressed")
    records = _records(spark, data_dir, spread=True)
    line = format_key_value_line("log_key", "log_value")
    compression_by_path = {f"{output}/gzip": True, f"{output}/bzip2": "bzip2"}
    for path, compression in compression_by_path.items():
        write_lines(records, line, path, compression=compression)
    extension = F.concat(F.lit("."), F.substring_index("file_name", ".", -1))
    lines = read_lines(spark, list(compression_by_path)).withColumn(
        "extension", extension
    )
    return count_line_copies(lines, "extension")


def shard_merge_by_key(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_name: str = "merged.log",
    *,
    single_file: bool = False,
) -> DataFrame:
    """Merge all shards into one log sorted by key, and assign record numbers."""
    records = _records(spark, data_dir).select(
        "log_key", "shard_id", "seq", "log_value"
    )
    output = output or new_scratch_path(spark, "merged")
    merged_df = write_merged(
        records, "log_key", "log_value", output, base_name, single_file=single_file
    )
    return number_presorted_rows(merged_df, "record_no").select(
        "record_no", *records.columns
    )


def kv_partition_sorted_write(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Partition records by key into sorted files, and assign record numbers within each file."""
    records = _records(spark, data_dir).select("log_key", "log_value")
    output = output or new_scratch_path(spark, "partitioned")
    partitioned_df = write_partitioned(
        records, "log_key", "log_value", output, num_partitions
    )
    numbered_df = number_presorted_rows(partitioned_df, "record_no", by=["output_no"])
    return numbered_df.select("output_no", "record_no", *records.columns)


def log_archive_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    codec: str | None = "lz4",
) -> DataFrame:
    """Archive records into one sorted ``<day>.log`` per day, and return the numbered lines.

    ``codec`` can be any installed codec; None selects gzip.
    """
    output = output or new_scratch_path(spark, "archive")
    write_named_files(
        _records(spark, data_dir).select("log_key", "log_value"),
        format_key_value_line("log_key", "log_value"),
        output,
        F.concat(_extract_key_date(), F.lit(".log")),
        ["log_key", "log_value"],
        compression=codec or True,
    )
    return read_numbered_lines(spark, output, per_file=True)


def framed_log_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one merged text log with stored record boundaries, and read one row per record."""
    output = output or new_scratch_path(spark, "framed")
    lines = _records(spark, data_dir).select(
        format_key_value_line("log_key", "log_value").alias("line")
    )
    numbered_df = number_rows(lines.dropna(), ["line"], "record_no").orderBy(
        "record_no"
    )
    write_records(
        numbered_df, F.col("record_no"), F.col("line"), output, FileNames("merged.log")
    )
    return read_records(spark, output)


def shard_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or duplicate sequence numbers and timestamp anomalies per shard."""
    return audit_shard_clocks(_records(spark, data_dir, spread=True))


def event_clock_restamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign record timestamps at one-second intervals within each shard."""
    restamped_df = reassign_timestamps(_records(spark, data_dir))
    return restamped_df.select("shard_id", "tick", "seq", "ts", "log_key", "log_value")


def log_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records into a typed table, quarantine the rest, and return all outcomes."""
    log_table = LogTable(spark, output or new_scratch_path(spark, "loaded"))
    log_table.load(_records(spark, data_dir, spread=True))
    return log_table.records().drop(
        "log_key", "log_value", "destination", "day", "load_id"
    )
