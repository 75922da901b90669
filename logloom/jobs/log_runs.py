"""Execute a table of log generation runs as one batch, each with its own settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import DEFAULT_SEED
from logloom.functions.log_fields import FIELD_DOMAINS
from logloom.functions.numbers import ceil_divide
from logloom.functions.templates import template_slots
from logloom.operators.expansion import explode_range
from logloom.operators.generation import get_dictionary_names
from logloom.operators.log_generation import (
    find_forms_missing_words,
    generate_by_layout,
)
from logloom.operators.shards import with_shard_clock
from logloom.operators.word_pool import WordPool
from logloom.scratch import checkpoint
from logloom.session import get_task_count
from logloom.sources.pieces import (
    assembled_folder,
    concat_part_files_in_bulk,
    write_files_in_place,
)
from logloom.sources.settings import DEFAULT_FILE_NAME, with_settings
from logloom.sources.text_files import format_key_value_line

# File name length limit on both HDFS and local file systems.
_MAX_FILE_NAME_BYTES = 255
# Escape patterns that allow path traversal or are illegal in Hadoop file names.
_NAME_ESCAPES = {"/": "%2F", ":": "%3A", r"\A\.(?=\.?\z)": "%2E"}
_MIN_LINES_PER_SPLIT = 8192


def _log_file_name() -> Column:
    name = F.coalesce("file_name", F.lit(DEFAULT_FILE_NAME))
    for pattern, replacement in _NAME_ESCAPES.items():
        name = F.regexp_replace(name, pattern, replacement)
    return F.concat(name, F.when(F.col("is_compress"), ".gz").otherwise(""))


def _run_error(pool: WordPool) -> Column:
    is_missing_words = F.exists(
        "slots", lambda slot: slot["form"].isin(find_forms_missing_words(pool))
    )
    is_name_too_long = F.octet_length(_log_file_name()) > _MAX_FILE_NAME_BYTES
    return (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when(F.isnull("slots"), "logFormat is malformed")
        .when(is_missing_words, "logFormat needs an unknown or empty dictionary")
        .when(is_name_too_long, "fileName is longer than file systems allow")
    )


def _shares(num_tasks: int) -> tuple[Column, Column]:
    """Return the maximum lines per split and the number of splits (one per task) for a run."""
    total_lines = F.col("total_lines")
    split_size = F.greatest(
        ceil_divide(total_lines, num_tasks), F.lit(_MIN_LINES_PER_SPLIT)
    )
    return split_size, ceil_divide(total_lines, split_size)


def _generate_task_rows(run_configs: DataFrame, num_tasks: int) -> DataFrame:
    """Generate the rows of all runs directly in the task (``task_no``) that will write them.

    Small logs are distributed evenly across tasks because per-file overhead dominates their cost.
    Large logs are split across consecutive tasks, with the split index in the ``share`` column.
    """
    total_lines = F.col("total_lines")
    split_size, num_splits = _shares(num_tasks)
    first_task = F.pmod(F.xxhash64("run_id"), num_tasks - num_splits + 1)
    splits = (
        run_configs.withColumn("share", F.explode(F.sequence(F.lit(0), num_splits - 1)))
        .withColumn("task_no", (first_task + F.col("share")).cast("int"))
        .repartitionById(num_tasks, "task_no")
    )
    start = F.col("share") * split_size
    rows = explode_range(
        splits, start, F.least(start + split_size, total_lines), "row_no"
    )
    timestamped_rows = with_shard_clock(
        rows, total_lines, F.col("maps_num"), F.col("started_at")
    )
    return timestamped_rows.drop("maps_num", "started_at", "shard", "seq")


def generate_run_records(
    run_configs: DataFrame, pool: WordPool, env: Mapping[str, str] | None, seed: int
) -> DataFrame:
    """Generate ready-to-write records for non-empty runs from their settings and ``slots``."""
    num_tasks = get_task_count(run_configs.sparkSession)
    rows = _generate_task_rows(run_configs, num_tasks)
    keys = ["run_id", "row_no"]
    return generate_by_layout(rows, keys, num_tasks, pool, env=env, seed=seed)


def _write_logs(run_configs: DataFrame, records: DataFrame, output_dir: str) -> None:
    """Write single-split logs directly; stage the others as part files and concatenate them."""
    _, num_splits = _shares(get_task_count(run_configs.sparkSession))
    with assembled_folder(run_configs.sparkSession, output_dir) as (
        folder,
        staging_dir,
    ):

        def part_path(base_dir: str, split_no: Column) -> Column:
            return F.concat_ws("/", F.lit(base_dir), "run_id", split_no)

        staged_name = part_path(
            staging_dir.removeprefix(f"{folder.path}/"), F.col("share")
        )
        name = F.when(num_splits > 1, staged_name).otherwise(F.col("name"))
        line = format_key_value_line("log_key", "log_value")
        write_files_in_place(records, line, name, F.col("is_compress"), folder)
        part_paths = F.transform(
            F.sequence(F.lit(0), num_splits - 1), lambda n: part_path(staging_dir, n)
        )
        multipart_logs = run_configs.filter(num_splits > 1).select(
            "name", part_paths.alias("pieces")
        )
        concat_part_files_in_bulk(multipart_logs, folder)


def execute_runs(
    runs: DataFrame,
    words: DataFrame,
    output_dir: str,
    *,
    env: Mapping[str, str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a log for each ``run_id, started_at, config_xml`` row and return a per-run report.

    Each log is written to ``<run_id>/<fileName>`` in the new directory ``output_dir``, with a
    ``.gz`` suffix if compressed. A run's own ``outputPath`` is ignored, so it cannot write
    elsewhere. Runs with invalid settings are reported with a ``problem`` and do not block other
    runs. A ``remark`` flags logs whose template produces no output.
    """
    pool = WordPool(words, get_dictionary_names(FIELD_DOMAINS.values()))
    run_configs = checkpoint(
        with_settings(runs)
        .withColumn("slots", template_slots(F.col("log_format")))
        .withColumns(
            {
                "problem": _run_error(pool),
                "name": F.concat_ws("/", "run_id", _log_file_name()),
            }
        )
    )
    is_valid = F.isnull("problem")
    has_output = is_valid & (F.col("total_lines") > 0)
    config_cols = [
        "total_lines",
        "maps_num",
        "started_at",
        "slots",
        "name",
        "is_compress",
    ]
    runs_to_write = (
        run_configs.filter(has_output)
        .select("run_id", *config_cols)
        .dropDuplicates(["run_id"])
    )
    _write_logs(
        runs_to_write, generate_run_records(runs_to_write, pool, env, seed), output_dir
    )

    has_empty_template = has_output & (F.size("slots") == 0)
    return run_configs.select(
        "run_id",
        F.when(has_output, "written")
        .when(is_valid, "empty")
        .otherwise("rejected")
        .alias("outcome"),
        "problem",
        F.when(has_empty_template, "logFormat has no directive between quotes").alias(
            "remark"
        ),
        F.when(has_output, F.col("name")).alias("log_name"),
        F.when(is_valid, F.col("is_compress")).alias("compressed"),
        F.when(is_valid, F.col("maps_num")).alias("shard_count"),
        F.when(is_valid, F.col("total_lines")).otherwise(0).alias("line_count"),
    )
