"""Shared streaming utilities: file source, triggers and exactly-once batch commits.

Each job stores its checkpoint alongside its output in the given folder. With an ``interval`` such
as ``"1 minute"``, it runs until stopped. Without one, it processes all available input and stops;
the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logloom.session import session_setting
from logloom.sources.versions import UpsertTable, VersionStore

# State that exceeds executor memory, such as a vocabulary, must spill to disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint in ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def foreach_batch_idempotent(
    stream_df: DataFrame,
    versions: VersionStore,
    commit: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``commit`` on each uncommitted batch, versioned by batch ID."""

    def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if not versions.has(batch_id):
            commit(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated so Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_if_new)


def start_streaming_upsert(
    agg_df: DataFrame, table: UpsertTable, folder: str, interval: str | None
) -> StreamingQuery:
    """Upsert the aggregates updated by each batch, keeping the table readable and up to date.

    The query uses the RocksDB state store regardless of the session's default provider.
    """
    writer = foreach_batch_idempotent(agg_df, table.versions, table.upsert).outputMode(
        "update"
    )
    with ExitStack() as stack:
        for key, value in _ROCKSDB_STATE_CONFIG.items():
            stack.enter_context(session_setting(agg_df.sparkSession, key, value))
        return start(writer, folder, interval)
