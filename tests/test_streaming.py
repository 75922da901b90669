"""Tests that streaming jobs neither lose nor duplicate records across restarts."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logloom.operators.log_generation import LogGenerator
from logloom.plans.dictionaries import load_dictionary_slices
from logloom.scratch import create_scratch_database
from logloom.sources.tables import create_literal_df
from logloom.streaming.batches import read_file_stream
from logloom.streaming.dictionaries import LookupService, StreamingCatalog
from logloom.streaming.logs import DailyLogFiles, GeneratedLog, RecordIngest
from logloom.streaming.running_totals import (
    RunningDailyStats,
    RunningTraffic,
    RunningWordCounts,
)
from tests.expected import START, format_log_key
from tests.support import assert_same_rows, collect_rows

NEXT_YEAR = START + timedelta(days=366)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Run a job over batches, simulating one crash between a sink write and its checkpoint commit."""

    def run(job, schema: str, *batches: list[tuple]):
        input_dir = str(tmp_path / "inbox")
        for batch_index, rows in enumerate(batches):
            create_literal_df(spark, rows, schema).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            job.start(
                read_file_stream(spark, input_dir, schema, files_per_batch=1)
            ).awaitTermination()
            assert job.read().count() > 0
            if batch_index == 0:
                for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
                    commit_file.unlink()
        return job.read()

    return run


def test_word_counts(spark, folder, run_with_crash):
    counts_df = run_with_crash(
        RunningWordCounts(spark, folder), "line string", [("A b",), ("",)], [("a\tc",)]
    )
    assert_same_rows(counts_df, [("a", 2), ("b", 1), ("c", 1)])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert (
        "RocksDBStateStoreProvider" in Path(folder, "checkpoint/offsets/0").read_text()
    )


def test_job_with_trigger_interval_stays_active(spark, folder, tmp_path):
    job = RunningWordCounts(spark, folder)
    input_dir = str(tmp_path / "inbox")
    line_df = create_literal_df(spark, [("word",)], "line string")
    line_df.write.parquet(input_dir)
    query = job.start(
        read_file_stream(spark, input_dir, line_df.schema), interval="100 milliseconds"
    )
    try:
        line_df.write.parquet(input_dir, mode="append")
        query.processAllAvailable()
        assert query.isActive
        assert_same_rows(job.read(), [("word", 2)])
    finally:
        query.stop()


def test_traffic_counts_late_rows_in_their_event_time_window(
    spark, folder, run_with_crash
):
    first_batch = [
        (1, format_log_key(0), "é"),
        (1, format_log_key(0, NEXT_YEAR), None),
        (1, "bad", "x"),
    ]
    late_batch = [(1, format_log_key(59), "x"), (2, format_log_key(1), "x")]
    schema = "shard_id bigint, log_key string, log_value string"
    traffic_df = run_with_crash(
        RunningTraffic(spark, folder), schema, first_batch, late_batch
    )
    assert_same_rows(traffic_df, [(START, 3, 2, 4), (NEXT_YEAR, 1, 1, 0)])


def test_daily_stats_include_late_rows_and_null_timestamps(
    spark, folder, run_with_crash
):
    job = RunningDailyStats(spark, folder, ["n"])
    stats_df = run_with_crash(
        job,
        "ts timestamp, n int",
        [(START, 5), (NEXT_YEAR, None)],
        [(START, -1), (None, 2)],
    )
    assert_same_rows(
        stats_df.drop("column_name"),
        [
            (START.date(), 2, 0, -1, 5, 4),
            (NEXT_YEAR.date(), 1, 1, None, None, None),
            (None, 1, 0, 2, 2, 2),
        ],
    )


def test_generated_values_are_deterministic_per_tick_across_batches(
    spark, folder, run_with_crash
):
    generator = LogGenerator(spark, '"%h %D"')
    schema = "tick bigint, ts timestamp"
    batches = [(1, START), (1, START), (2, None)], [(1, NEXT_YEAR), (3, START)]
    streamed_df = run_with_crash(
        GeneratedLog(spark, folder, generator, ["tick"]), schema, *batches
    )
    batch_df = generator.generate(
        create_literal_df(spark, sum(batches, []), schema).dropna(), ["tick"]
    )
    assert_same_rows(streamed_df, collect_rows(batch_df.drop("ts")))
    assert streamed_df.select("log_value").distinct().count() == 2


def test_lines_are_appended_to_daily_log_files(spark, folder, run_with_crash):
    job = DailyLogFiles(spark, folder, r'"\"%U\""')
    lines_df = run_with_crash(
        job, "ts timestamp, url string", [(START, "/a")], [(START, "/a"), (None, None)]
    )
    assert_same_rows(
        lines_df,
        [("2024-01-01", f'{format_log_key(0)}\t"/a"')] * 2 + [("other", '"-"')],
    )


def test_ingest_deduplicates_records_regardless_of_lateness(
    spark, folder, run_with_crash
):
    database = create_scratch_database(spark)
    job = RecordIngest(spark, folder, f"{database}.records", f"{database}.quarantine")
    first_batch = [(1, START), (1, START), (2, NEXT_YEAR), (3, None)]
    second_batch = [(1, START), (3, None), (4, START)]
    ingested_df = run_with_crash(
        job, "record_id bigint, ts timestamp", first_batch, second_batch
    )
    assert_same_rows(
        ingested_df.drop("ts"),
        [
            (1, START.date(), "table"),
            (2, date(2025, 1, 1), "table"),
            (3, None, "quarantine"),
        ]
        + [(4, START.date(), "table")],
    )


def test_out_of_order_entry_does_not_overwrite_newer_entry(
    spark, folder, run_with_crash
):
    def make_entry(entry_id: int, name: str) -> tuple:
        children = f"<code>{entry_id}</code><tag/>"
        return entry_id, f'<DataDictionary name="{name}">{children}</DataDictionary>'

    attributes = dict.fromkeys(["code", "tag", "vtype", "case_flag"], F.lit("old"))
    initial_df = create_literal_df(
        spark, [(1, "a"), (2, "kept")], "dict_id bigint, dict_name string"
    )
    job = StreamingCatalog(initial_df.withColumns(attributes), folder)
    first_batch = [make_entry(5, "a"), make_entry(1, "new"), (9, "<cut")]
    second_batch = [make_entry(3, "a"), make_entry(4, "new")]
    assert_same_rows(
        run_with_crash(
            job, "entry_id bigint, entry_xml string", first_batch, second_batch
        ),
        [("a", 1, "5", "", None, None, 5, 2), ("kept", 2, *["old"] * 4, None, 0)]
        + [("new", 3, "4", "", None, None, 4, 2)],
    )
    assert_same_rows(job.quarantine(), [(9, "<cut")])


def test_lookup_requests_are_resolved_and_counted_exactly_once(
    spark, data_dir, folder, run_with_crash
):
    slices = load_dictionary_slices(spark, data_dir)
    domain_id, index, word = slices.entries.first()
    batches = [(8, domain_id, index), (9, domain_id, -1)], [
        (7, domain_id, index),
        (6, None, 0),
    ]
    schema = "request_id bigint, domain_id bigint, value_index bigint"
    counts_df = run_with_crash(LookupService(slices, folder), schema, *batches)
    assert_same_rows(counts_df, [(domain_id, word, 2, 7), (domain_id, None, 1, 9)])
