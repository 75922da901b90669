"""Load raw log records into a typed table partitioned by day, quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import utc_day
from logloom.operators.log_parsing import PARSED_SCHEMA, parse_records
from logloom.operators.sketches import fingerprint
from logloom.operators.template_parsing import parse_by_template

_RAW_COLUMNS = ("log_key", "log_value")
_PARTITION_KEYS = ("destination", "day", "load_id")
_SCHEMA = (
    "shard_id bigint, seq bigint, outcome string, log_key string, log_value string, "
    f"{PARSED_SCHEMA}, destination string, day date, load_id string"
)


class LogTable:
    """A dataset with valid records in ``destination=table`` and a sibling quarantine partition.

    A single write populates both, so the input is read and parsed once. Each load has its own
    partitions within each day, and rerunning a load overwrites only those partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def load(self, records: DataFrame, load_id: str | None = None) -> None:
        """Parse and store ``shard_id, seq, log_key, log_value`` records, keeping duplicates.

        ``load_id`` defaults to a content fingerprint, which costs an extra pass over the records.
        """
        is_valid = F.col("outcome") == "ok"
        output_df = parse_records(records).withColumns(
            {
                **{name: F.when(~is_valid, F.col(name)) for name in _RAW_COLUMNS},
                "destination": F.when(is_valid, "table").otherwise("quarantine"),
                "day": utc_day(F.col("ts")),
                "load_id": F.lit(load_id or fingerprint(records)),
            }
        )
        writer = output_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode="overwrite", partitionBy=list(_PARTITION_KEYS))

    def records(self) -> DataFrame:
        """Return all records with their ``outcome``: parsed fields if valid, raw text if not."""
        return self._spark.read.schema(_SCHEMA).parquet(self._path)

    def table(self) -> DataFrame:
        """Return the valid records."""
        valid_df = self.records().filter(F.col("destination") == "table")
        return valid_df.drop("destination", "outcome", *_RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records."""
        invalid_df = self.records().filter(F.col("destination") == "quarantine")
        return invalid_df.select("shard_id", "seq", "outcome", *_RAW_COLUMNS, "load_id")


def load_by_template(
    lines: DataFrame, log_templates: DataFrame, path: str
) -> DataFrame:
    """Parse lines with ``parse_by_template``, write them to a new table and return that table.

    The table is partitioned by ``outcome``. Only quarantined rows keep their raw text and template.
    """
    raw_cols = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("log_value", "log_format")
    }
    parsed = parse_by_template(lines, log_templates).withColumns(raw_cols)
    parsed.write.partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path)
