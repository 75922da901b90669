"""Plans that format access records as log lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import log_key
from logloom.functions.log_fields import COMBINED_FORMAT, FULL_FORMAT
from logloom.operators.log_printing import (
    find_malformed_templates,
    format_by_template,
    format_records,
)
from logloom.scratch import new_scratch_path, store_table
from logloom.sources.tables import read_table

_log = logging.getLogger(__name__)


def render_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each record in the combined log format, keyed by timestamp."""
    return read_table(spark, data_dir, "access_records").select(
        "record_id",
        log_key(F.col("ts")).alias("log_key"),
        format_records(spark, COMBINED_FORMAT).alias("log_value"),
    )


def render_all_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each record as a log line that includes every directive."""
    line = format_records(spark, FULL_FORMAT).alias("log_value")
    return read_table(spark, data_dir, "access_records").select("record_id", line)


def render_by_template(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Write malformed templates to ``report_path``, then render records in their server's format."""
    report_path = report_path or new_scratch_path(spark, "malformed-templates")
    log_templates = read_table(spark, data_dir, "log_templates")
    if count := store_table(
        find_malformed_templates(log_templates), report_path
    ).count():
        _log.warning(
            "%d malformed templates are listed, with their problems, in %s",
            count,
            report_path,
        )
    records = read_table(spark, data_dir, "access_records", spread=True)
    return format_by_template(records, log_templates).select("record_id", "log_value")
