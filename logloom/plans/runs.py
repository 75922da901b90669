"""Plans that parse, validate and execute requested log-generation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import log_key
from logloom.jobs.log_runs import execute_runs
from logloom.operators.log_printing import validate_templates
from logloom.operators.shards import RemainderPolicy, expand_runs
from logloom.scratch import checkpoint, new_scratch_path
from logloom.sources.dictionary_store import read_dictionaries
from logloom.sources.settings import SETTING_COLUMNS, with_settings
from logloom.sources.tables import read_table


def _read_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_settings", spread=True)


def run_settings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's settings with defaults applied; all settings are null for invalid runs."""
    is_valid = F.isnull("problem")
    settings = (F.when(is_valid, F.col(name)).alias(name) for name in SETTING_COLUMNS)
    return with_settings(_read_run_settings(spark, data_dir)).select(
        "run_id", is_valid.alias("valid"), *settings
    )


def run_template_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every token in each run's template without starting any run."""
    templates = with_settings(_read_run_settings(spark, data_dir)).select(
        "run_id", "log_format"
    )
    return validate_templates(templates, "log_format")


def shard_row_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand valid runs into numbered, timestamped shard rows under both remainder policies."""
    valid_runs = with_settings(_read_run_settings(spark, data_dir)).filter(
        F.isnull("problem")
    )
    runs = checkpoint(
        valid_runs.select(
            "run_id", "started_at", "total_lines", "maps_num", "parallelism"
        )
    )
    rows_with_remainder, rows_without_remainder = (
        expand_runs(runs, "total_lines", shard_count_col, "started_at", policy).select(
            "run_id",
            F.lit(policy.value).alias("remainder_rule"),
            "shard",
            "seq",
            log_key(F.col("ts")).alias("log_key"),
        )
        for policy, shard_count_col in (
            (RemainderPolicy.LAST, "maps_num"),
            (RemainderPolicy.DROP, "parallelism"),
        )
    )
    return rows_with_remainder.unionByName(rows_without_remainder)


def access_log_runs_any_template(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a separate log for each requested run and return each run's status."""
    words = read_dictionaries(spark, data_dir).words
    return execute_runs(
        _read_run_settings(spark, data_dir),
        words,
        output or new_scratch_path(spark, "logs"),
    )
