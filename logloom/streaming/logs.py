"""Streaming jobs that generate, format and ingest log records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.clock import log_key, utc_day
from logloom.operators.log_generation import LogGenerator
from logloom.operators.log_printing import format_records
from logloom.sources.text_files import format_key_value_line, read_routed_lines
from logloom.sources.versions import VersionStore
from logloom.sources.warehouse import CatalogTable
from logloom.streaming.batches import foreach_batch_idempotent, start

UNDATED_ROUTE = "other"


class GeneratedLog:
    """A synthetic log that appends one generated record per tick of the input stream."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        generator: LogGenerator,
        key_cols: Sequence[str],
    ):
        self._folder = base_dir
        self._generator = generator
        self._keys = list(key_cols)
        self._versions = VersionStore(spark, base_dir)

    def start(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. Values are deterministic per key; ticks with null ``ts`` are dropped."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            records = self._generator.generate(batch_df, self._keys)
            self._versions.commit(batch_id, records=records.drop("ts"))

        valid_ticks = ticks.filter(F.isnotnull("ts")).select(*self._keys, "ts")
        return start(
            foreach_batch_idempotent(valid_ticks, self._versions, write_batch),
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the key columns, ``log_key`` and ``log_value`` of all committed records."""
        return self._versions.read("records")


class DailyLogFiles:
    """Appends streaming request records to text logs in ``<base_dir>/logs/route=<day>``."""

    def __init__(self, spark: SparkSession, base_dir: str, log_format: str):
        self._spark = spark
        self._folder = base_dir
        self._value = format_records(spark, log_format)

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Write records partitioned by event date, even if late. Null ``ts`` goes to ``other``."""
        ts = F.col("ts")
        route = F.coalesce(utc_day(ts).cast("string"), F.lit(UNDATED_ROUTE)).alias(
            "route"
        )
        lines = records.select(
            route, format_key_value_line(log_key(ts), self._value).alias("line")
        )
        writer = lines.writeStream.format("text").partitionBy("route")
        return start(
            writer.option("path", f"{self._folder}/logs"), self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return ``route, line`` for all committed micro-batches."""
        return read_routed_lines(self._spark, f"{self._folder}/logs", "route")


class RecordIngest:
    """Ingests a stream into a day-partitioned table, deduplicating on ``record_id``.

    Records with a null timestamp go to a quarantine table. Deduplicating against the target
    tables, rather than state that a watermark evicts, catches arbitrarily late duplicates and
    makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, base_dir: str, table: str, quarantine: str):
        self._spark = spark
        self._folder = base_dir
        self._table = table
        self._quarantine = quarantine

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Create both catalog tables if they do not exist and merge each micro-batch into them."""
        dated_records = records.withColumn("day", utc_day(F.col("ts")))
        for table_name, partition_cols in (
            (self._table, ["day"]),
            (self._quarantine, []),
        ):
            if not self._spark.catalog.tableExists(table_name):
                empty_df = self._spark.createDataFrame([], dated_records.schema).limit(
                    0
                )
                CatalogTable.create(empty_df, table_name, partition_cols)
        return start(
            dated_records.writeStream.foreachBatch(self._merge), self._folder, interval
        )

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        has_day = F.isnotnull("day")
        for table_name, condition in (
            (self._table, has_day),
            (self._quarantine, ~has_day),
        ):
            CatalogTable(batch_df.sparkSession, table_name).merge_new(
                batch_df.filter(condition), "record_id"
            )
            # Micro-batches run in a cloned session, so this session's file listing goes stale.
            self._spark.catalog.refreshTable(table_name)

    def read(self) -> DataFrame:
        """Return all ingested records with their ``destination``: ``table`` or ``quarantine``."""
        valid_df, quarantined_df = (
            self._spark.table(table_name).withColumn("destination", F.lit(destination))
            for destination, table_name in (
                ("table", self._table),
                ("quarantine", self._quarantine),
            )
        )
        return valid_df.unionByName(quarantined_df)
