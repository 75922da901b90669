"""Generate an access log from the settings of a single run."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import DEFAULT_START
from logloom.functions.draws import DEFAULT_SEED
from logloom.operators.log_generation import LogGenerator
from logloom.operators.shards import RemainderPolicy, generate_shard_rows
from logloom.operators.sketches import fingerprint
from logloom.operators.word_pool import Words
from logloom.sources.filesystem import SUCCESS_MARKER, Folder
from logloom.sources.record_files import (
    has_increment,
    read_increments,
    read_records,
    write_increment,
    write_records,
)
from logloom.sources.settings import DEFAULT_FILE_NAME, RunSettings
from logloom.sources.text_files import FileNames, format_key_value_line

_RUN_METADATA_FILE = "_run.json"


@dataclass(frozen=True)
class LogRun:
    """A log generation run: its settings and the other parameters that determine its output.

    ``RemainderPolicy.DROP`` generates ``parallelism`` equal shards and drops the remainder, while
    ``RemainderPolicy.LAST`` generates exactly the requested row count across ``maps_num`` shards.
    """

    settings: RunSettings
    remainder: RemainderPolicy = RemainderPolicy.LAST
    start: datetime = DEFAULT_START
    seed: int = DEFAULT_SEED
    env: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.settings.output_path:
            raise ValueError("The settings name no outputPath")

    @property
    def shards(self) -> int:
        keeps_remainder = self.remainder == RemainderPolicy.LAST
        return self.settings.maps_num if keeps_remainder else self.settings.parallelism

    def _generator(self, spark: SparkSession, words: Words | None) -> LogGenerator:
        return LogGenerator(
            spark, self.settings.log_format, words, env=self.env, seed=self.seed
        )

    def _records(
        self, spark: SparkSession, generator: LogGenerator, part: slice = slice(None)
    ) -> DataFrame:
        shard_args = (
            self.settings.total_lines,
            self.shards,
            self.remainder,
            self.start,
        )
        rows = generate_shard_rows(
            spark, *shard_args, part=part, rows_per_task=generator.rows_per_task
        )
        return generator.generate(rows, ["row_no"])

    def write(
        self,
        spark: SparkSession,
        words: Words | None = None,
        *,
        replace: bool = False,
        single_file: bool = False,
    ) -> DataFrame:
        """Write the log in timestamp order and return its ``line_no, log_key, log_value``.

        Each task covers a contiguous time range, so no merge is needed. Lines are streamed to
        files and only sorted within partitions if the word lookup required a shuffle. In that
        case each task covers a shorter range, so larger logs need more tasks, not more memory.
        """
        generator = self._generator(spark, words)
        records = self._records(spark, generator)
        is_sorted = generator.pool is None or generator.pool.keeps_order
        base_name = self.settings.file_name or DEFAULT_FILE_NAME
        write_records(
            records if is_sorted else records.sortWithinPartitions("row_no"),
            F.col("row_no"),
            format_key_value_line("log_key", "log_value"),
            self.settings.output_path,
            FileNames(base_name, single_file, self.settings.is_compress),
            replace=replace,
        )
        return records.select(F.col("row_no").alias("line_no"), "log_key", "log_value")

    def write_resumably(
        self,
        spark: SparkSession,
        words: Words | None = None,
        *,
        part_lines: int,
        max_parts: int | None = None,
    ) -> int:
        """Write up to ``max_parts`` pending parts of the log and return the number written.

        Each part covers a time range and is committed independently as ``part=<n>/shard=<s>``.
        Rerunning after an interruption skips committed parts and rewrites the rest. Raises an
        error if any input that determines the output has changed between attempts.
        """
        generator = self._generator(spark, words)
        folder = Folder(spark, self.settings.output_path)
        words_hash = generator.pool and fingerprint(generator.pool.words)
        _claim_output_dir(
            folder, {**asdict(self), "part_lines": part_lines, "words": words_hash}
        )

        line_count = self.remainder.row_count(self.settings.total_lines, self.shards)
        pending_parts = [
            (part_no, slice(offset, offset + part_lines))
            for part_no, offset in enumerate(range(0, line_count, part_lines))
            if not has_increment(folder, part_no)
        ]
        parts_to_write = pending_parts[:max_parts]
        for part_no, part in parts_to_write:
            write_increment(
                self._records(spark, generator, part),
                "shard",
                F.col("seq"),
                format_key_value_line("log_key", "log_value"),
                folder.path,
                part_no,
                compression=self.settings.is_compress,
            )
        if parts_to_write == pending_parts and not folder.exists(SUCCESS_MARKER):
            folder.write_text(SUCCESS_MARKER)
        return len(parts_to_write)

    def read_parts(self, spark: SparkSession) -> DataFrame:
        """Read the committed parts of the log as ``shard, seq, log_key, log_value``."""
        return read_increments(spark, self.settings.output_path, "shard").select(
            F.col("shard").cast("int"),
            F.col("record_no").alias("seq"),
            *_split_key_value(),
        )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``LogRun.write`` records, with any content, as ``line_no, log_key, log_value``."""
    return read_records(spark, path).select(
        F.col("record_no").alias("line_no"), *_split_key_value()
    )


def _split_key_value() -> tuple[Column, Column]:
    key = F.substring_index("record", "\t", 1)
    return key.alias("log_key"), F.substr("record", F.length(key) + 2).alias(
        "log_value"
    )


def _claim_output_dir(folder: Folder, metadata: Mapping[str, object]) -> None:
    """Write run metadata to a new directory, or verify that the existing metadata matches."""
    metadata_json = json.dumps(metadata, default=str, sort_keys=True, indent=2)
    if folder.exists(_RUN_METADATA_FILE):
        if folder.read_text(_RUN_METADATA_FILE) != metadata_json:
            raise ValueError(
                f"{folder.path} was started with other settings or dictionaries"
            )
    elif folder.names():
        raise FileExistsError(
            f"{folder.path} holds files that no resumable run has written"
        )
    else:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        folder.write_text(temp_name, metadata_json)
        folder.rename(temp_name, _RUN_METADATA_FILE)
