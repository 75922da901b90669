"""Tests that records round-trip as one row each, even with embedded line breaks."""

import random

import pytest
from pyspark.sql import functions as F

from logloom.session import session_setting
from logloom.sources.record_files import (
    read_increments,
    read_records,
    write_increment,
    write_records,
)
from logloom.sources.tables import create_literal_df
from logloom.sources.text_files import FileNames
from tests.support import assert_same_rows, get_physical_plan, read_data_files

# Synthetic fragments that could be mistaken for record boundaries.
TEXT_FRAGMENTS = [
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "see\n[1] below",
    "\n[2024-01-01 00:00:00]\t",
    "é",
    "plain",
]


def texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 3))) for _ in range(count)
    ]


def write(spark, records, path, file_names=FileNames("log"), **options) -> None:
    df = create_literal_df(spark, enumerate(records), "n bigint, text string")
    write_records(df, F.col("n"), F.col("text"), str(path), file_names, **options)


def test_plain_text_records_round_trip_across_input_splits(
    spark, tmp_path, either_scale
):
    records = ["\n", *texts(500), "\n"]
    write(spark, records, tmp_path / "log [1]")
    stored_bytes = b"".join(read_data_files(tmp_path / "log [1]").values())
    assert stored_bytes.decode() == "".join(f"{record}\n" for record in records)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        assert_same_rows(
            read_records(spark, str(tmp_path / "log [1]")), enumerate(records)
        )


def test_merged_compressed_file_preserves_record_boundaries(spark, tmp_path):
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "7"):
        write(spark, texts(100), tmp_path / "log", FileNames("all", True, "gzip"))
    assert list(read_data_files(tmp_path / "log")) == ["all.gz"]
    assert_same_rows(read_records(spark, str(tmp_path / "log")), enumerate(texts(100)))


@pytest.mark.parametrize("records", [["a\r", "", None], []])
def test_overwriting_log_replaces_record_boundaries(spark, tmp_path, records):
    write(spark, texts(20), tmp_path / "log")
    write(spark, records, tmp_path / "log", replace=True)
    result_df = read_records(spark, str(tmp_path / "log"))
    assert "partitioning" not in get_physical_plan(result_df)
    assert_same_rows(result_df, enumerate(record or "" for record in records))


def test_failed_write_leaves_no_data_or_boundary_files(spark, tmp_path):
    failing_col = F.expr("if(id = 7, raise_error('stopped'), 'two\nlines')")
    with pytest.raises(Exception, match="stopped"):
        write_records(
            spark.range(8),
            F.col("id"),
            failing_col,
            str(tmp_path / "log"),
            FileNames("log"),
        )
    assert not list(tmp_path.glob("log/[!_]*")) + list(tmp_path.glob("log/_[bS]*"))


def test_incremental_writes_append_to_multiple_logs(spark, tmp_path):
    path = str(tmp_path / "logs")
    log_names = ["a", "b/c 50%"]
    assert_same_rows(read_increments(spark, path, "log"), [])
    rows = [(log_names[n % 2], n // 2, text) for n, text in enumerate(texts(110))]
    for part_no in range(11):
        batch_df = create_literal_df(
            spark, rows[10 * part_no :][:10], "log string, n bigint, text string"
        )
        write_increment(
            batch_df.coalesce(2), "log", F.col("n"), F.col("text"), path, part_no
        )
    assert_same_rows(read_increments(spark, path, "log"), rows)
