"""Pipelines that create, scan and query catalog tables of requests and manage their partitions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import utc_day
from logloom.functions.text import register_lower_case
from logloom.jobs.table_changes import rename_partition_values
from logloom.operators.traffic import aggregate_requests
from logloom.scratch import create_scratch_database
from logloom.sources.tables import read_table
from logloom.sources.warehouse import ANY, BucketSpec, CatalogTable

_log = logging.getLogger(__name__)

PARTITION_KEYS = ("day", "protocol")
PARTITION_SPECS = {
    "full": (date(2024, 1, 9), "http"),
    "leading": (date(2024, 1, 3),),
    "wildcard": (ANY, "ftp"),
}
PROTOCOL_RENAMES = {"ftp": "sftp", "HTTP": "http", None: "unknown"}


def read_requests(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read access records and derive their partition columns; an empty protocol becomes null."""
    return read_table(spark, data_dir, "access_records", spread=spread).withColumns(
        {"day": utc_day(F.col("ts")), "protocol": F.nullif("protocol", F.lit(""))}
    )


def _create_requests_table(
    spark: SparkSession,
    data_dir: str,
    name: str | None,
    bucket_spec: BucketSpec | None = None,
) -> CatalogTable:
    name = name or f"{create_scratch_database(spark)}.requests"
    return CatalogTable.create(
        read_requests(spark, data_dir), name, PARTITION_KEYS, bucket_spec
    )


def warehouse_create_job(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Create a partitioned, bucketed and sorted requests table, log its DDL, and aggregate it."""
    table = _create_requests_table(
        spark, data_dir, name, BucketSpec(4, by=["remote_ip"], sorted_by=["ts"])
    )
    _log.info("Created:\n%s", table.definition())
    record_count = F.count_distinct("record_id").alias("record_count")
    return aggregate_requests(table.read(), *PARTITION_KEYS, extra=(record_count,))


def warehouse_read_job(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Create the orders table, then look it up by name and read its first column."""
    name = name or f"{create_scratch_database(spark)}.orders"
    CatalogTable.create(read_table(spark, data_dir, "orders"), name)
    return CatalogTable(spark, name).column_at(0, "bigint", "first_value")


def partition_scan_by_spec(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Create the requests table and scan the partitions matching each of ``PARTITION_SPECS``."""
    table = _create_requests_table(spark, data_dir, name)
    scans = (
        table.scan_by_values(*partition_values).select(
            F.lit(spec_name).alias("spec_name"),
            "record_id",
            *PARTITION_KEYS,
            "status",
            "bytes_sent",
        )
        for spec_name, partition_values in PARTITION_SPECS.items()
    )
    return reduce(DataFrame.unionByName, scans)


def partition_scan_by_filter(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    days: tuple[date, date] = (date(2024, 1, 4), date(2024, 1, 10)),
) -> DataFrame:
    """Create the requests table and aggregate a filtered scan by partition and status.

    The scan includes HTTP(S) traffic within the ``days`` range and all rows with a null day.
    """
    is_web_traffic = F.col("day").between(*days) & F.col("protocol").startswith("http")
    filtered_df = _create_requests_table(spark, data_dir, name).scan(
        is_web_traffic | F.isnull("day")
    )
    return aggregate_requests(filtered_df, *PARTITION_KEYS, "status")


def partition_drop(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    retention_cutoff: date = date(2024, 1, 5),
) -> DataFrame:
    """Create the requests table, drop expired and FTP partitions, and aggregate the rest."""
    table = _create_requests_table(spark, data_dir, name)
    table.drop_partitions(
        (F.col("day") < retention_cutoff) | (F.col("protocol") == "ftp")
    )
    return aggregate_requests(table.read(), *PARTITION_KEYS)


def partition_rename(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    protocol_renames: Mapping[str | None, str] = PROTOCOL_RENAMES,
) -> DataFrame:
    """Create the requests table and rename its protocol partitions.

    A rename is skipped if the target partition already exists for that day.
    """
    return rename_partition_values(
        _create_requests_table(spark, data_dir, name), "protocol", protocol_renames
    )


def lower_case_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase users and request lines with the registered ``to_lower_case`` SQL function."""
    register_lower_case(spark)
    return spark.sql(
        """
        SELECT record_id,
               to_lower_case(remote_user) AS user_lower,
               to_lower_case(request_line) AS request_lower
        FROM {requests}
        """,
        requests=read_table(spark, data_dir, "access_records"),
    )
