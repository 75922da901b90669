"""Fault injection that simulates executor loss by dropping a running job's shuffle output."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark import SparkStageInfo
from pyspark.sql import DataFrame, SparkSession

from logloom.session import session_setting
from tests.support import assert_same_rows, collect_rows

_POLL_SECONDS = 0.01


def _get_stages(spark: SparkSession, job_id: int) -> list[SparkStageInfo]:
    tracker = spark.sparkContext.statusTracker()
    job_info = tracker.getJobInfo(job_id)
    return (
        list(filter(None, map(tracker.getStageInfo, job_info.stageIds)))
        if job_info
        else []
    )


def _inject_shuffle_loss(spark: SparkSession, stop_event: Event) -> set[int]:
    """Unregister all shuffle output once per job with a completed task; return those job IDs."""
    sc, affected_job_ids = spark.sparkContext, set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    while not stop_event.wait(_POLL_SECONDS):
        for job_id in set(sc.statusTracker().getActiveJobsIds()) - affected_job_ids:
            if any(stage.numCompletedTasks for stage in _get_stages(spark, job_id)):
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_job_ids.add(job_id)
    return affected_job_ids


def assert_survives_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that the job returns the same rows when shuffle loss forces stage retries.

    Uses more tasks than cores, so some read the first attempt's output and others the retry's.
    """
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        ThreadPoolExecutor(1) as pool,
    ):
        baseline_rows = collect_rows(job())
        stop_event = Event()
        future = pool.submit(_inject_shuffle_loss, spark, stop_event)
        try:
            assert_same_rows(job(), baseline_rows)
        finally:
            stop_event.set()
    assert baseline_rows
    assert any(
        stage.currentAttemptId
        for job_id in future.result()
        for stage in _get_stages(spark, job_id)
    )
