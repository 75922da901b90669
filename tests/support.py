"""Helpers for comparing results with DuckDB, with plain Python and with expected frequencies."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import create_literal_df


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _normalize_value(value: object) -> Hashable:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC and arrays to tuples."""
    return _arrow_to_tuples(df.toArrow())


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    input_df = create_literal_df(spark, zip(inputs), f"given {data_type}")
    return dict(collect_rows(input_df.select("given", function(F.col("given")))))


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, within floating-point tolerance."""
    actual, expected = collect_rows(df), [
        tuple(map(_normalize_value, row)) for row in expected
    ]
    if "double" not in dict(df.dtypes).values():
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
        return

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(row) == approx_row


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, _arrow_to_tuples(expected))


def assert_frequencies(
    samples: Iterable[Hashable], weights: Mapping[Hashable, float]
) -> None:
    """Assert that each count is within ``6 * stddev + 6`` of the count expected from its weight."""
    counts = Counter(samples)
    assert counts.keys() <= weights.keys()
    total_weight = sum(weights.values())
    for value, weight in weights.items():
        probability = weight / total_weight
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 6 * math.sqrt(expected * (1 - probability)) + 6
        ), value


def assert_uniform(samples: Iterable[Hashable], values: Iterable[Hashable]) -> None:
    assert_frequencies(samples, Counter(values))


def total_variation(first: Iterable[Hashable], second: Iterable[Hashable]) -> float:
    """Return the total variation distance between the empirical distributions of two samples."""
    a, b = Counter(first), Counter(second)
    a_total, b_total = a.total(), b.total()
    return (
        sum(
            abs(a[value] / a_total - b[value] / b_total)
            for value in a.keys() | b.keys()
        )
        / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage of the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = set()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long sessions evict skipped stages first. They did no work, so only they may be missing.
        retained_ids = list(filter(tracker.getStageInfo, job.stageIds))
        assert (
            len(job.stageIds) - len(retained_ids)
            <= store.job(job.jobId).numSkippedStages()
        )
        stage_ids.update(retained_ids)
    stages += map(store.lastStageAttempt, stage_ids)


def read_data_files(directory: Path) -> dict[str, bytes]:
    """Read data files recursively and return their contents by relative path, in path order."""
    paths = (
        path.relative_to(directory)
        for path in sorted(directory.rglob("*"))
        if path.is_file()
    )
    return {
        str(path): (directory / path).read_bytes()
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def build_settings_xml(**values: object) -> str:
    properties = "".join(
        f"<property><name>{name}</name><value>{escape(str(value))}</value></property>"
        for name, value in values.items()
    )
    return f"<configuration>{properties}</configuration>"
