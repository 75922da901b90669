"""Batch and incremental word counts over directories of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import widen_to_decimal
from logloom.functions.text import whitespace_tokens
from logloom.jobs.sorted_output import part_file_name
from logloom.operators.ordering import get_output_partition
from logloom.operators.word_counts import Tokenizer, count_words
from logloom.scratch import checkpoint
from logloom.sources.filesystem import Folder, literal_path
from logloom.sources.tables import create_literal_df
from logloom.sources.text_files import (
    format_key_value_line,
    read_lines,
    write_named_files,
    write_ordered_lines,
)
from logloom.sources.versions import VersionStore

_FILES_SCHEMA = "uri string, size bigint, modified timestamp, checksum decimal(29,0)"


def count_words_in_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tokenizer: Tokenizer = whitespace_tokens,
    *,
    files: int | None = 1,
    replace: bool = False,
) -> None:
    """Count the words in ``input_dir`` and write one tab-separated word and count per line.

    ``files`` sets the number of output files, each sorted by word. If None, the output is
    globally sorted and the number of files depends on the data volume.
    """
    if Folder(spark, output_dir).holds(input_dir):
        raise ValueError(f"The output folder {output_dir} holds the input")
    counts = count_words(read_lines(spark, input_dir), "line", tokenizer)
    line = format_key_value_line("word", "cnt")
    if files is None:
        write_ordered_lines(
            counts.orderBy("word"), line, output_dir, "part", replace=replace
        )
    else:
        file_name = part_file_name(get_output_partition(F.col("word"), files), files)
        write_named_files(
            counts, line, output_dir, file_name, ["word"], replace=replace
        )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``count_words_in_folder`` output as ``word, cnt``. Words may contain tabs."""
    count_str = F.substring_index("line", "\t", -1)
    word = F.left("line", F.length("line") - F.length(count_str) - 1)
    return read_lines(spark, path).select(
        word.alias("word"), count_str.cast("bigint").alias("cnt")
    )


class WordCountStore:
    """A versioned store of word counts and processed file paths, updated atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def _stored(
        self, name: str, schema: str, num_merges: int | None = None
    ) -> DataFrame:
        if versions := self._versions.committed()[:num_merges]:
            return self._versions.read(name, versions[-1:])
        return create_literal_df(self._spark, [], schema)

    def merge_count(self) -> int:
        """Return the number of batches merged into the counts."""
        return len(self._versions.committed())

    def counts(self, num_merges: int | None = None) -> DataFrame:
        """Return the latest ``word, cnt`` totals, or the snapshot after ``num_merges`` merges."""
        return self._stored("counts", "word string, cnt bigint", num_merges)

    def growth(self, num_merges: int) -> DataFrame:
        """Return each word's ``cnt_before``, as of ``num_merges`` merges, and current ``cnt``."""
        counts_before = self.counts(num_merges).withColumnRenamed("cnt", "cnt_before")
        return counts_before.join(self.counts(), "word", "right").fillna(0)

    def _with_checksums(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``files`` with a ``checksum`` of each file's lines, and the lines themselves."""
        paths = [literal_path(file.path) for file in files.select("path").collect()]
        lines = self._spark.read.text(paths).select("_metadata.file_path", "value")
        lines = lines.toDF("uri", "line")
        checksums = lines.groupBy("uri").agg(
            F.sum(widen_to_decimal(F.xxhash64("line"))).alias("checksum")
        )
        return files.join(checksums, "uri", "left"), lines

    def _refuse_changed(
        self, incoming_files: DataFrame, processed_files: DataFrame
    ) -> None:
        """Raise if a processed file changed. Only files with a new size or mtime are reread."""
        known_files = incoming_files.join(processed_files, "uri", "left_semi")
        modified_files = known_files.join(
            processed_files, ["uri", "size", "modified"], "left_anti"
        )
        if modified_files.isEmpty():
            return
        current_checksums = self._with_checksums(modified_files)[0].select(
            "uri", "checksum"
        )
        if changed := current_checksums.subtract(
            processed_files.select("uri", "checksum")
        ).first():
            raise ValueError(f"{changed.uri} has changed since its words were counted")

    def add_new_files(self, input_dir: str) -> int:
        """Merge word counts from new files, identified by full path, and return the file count.

        Previously processed files are skipped. Raises an error if their lines have changed.
        """
        processed_files = self._stored("files", _FILES_SCHEMA)
        listing = self._spark.read.format("binaryFile").load(input_dir)
        file_metadata = listing.select(
            "path", "_metadata.file_path", "length", "modificationTime"
        )
        incoming_files = checkpoint(
            file_metadata.toDF("path", "uri", "size", "modified")
        )
        self._refuse_changed(incoming_files, processed_files)
        new_files = checkpoint(incoming_files.join(processed_files, "uri", "left_anti"))
        if new_file_count := new_files.count():
            files, lines = self._with_checksums(new_files)
            grouped_counts = (
                self.counts().union(count_words(lines, "line")).groupBy("word")
            )
            self._versions.commit(
                self._versions.upcoming(),
                counts=grouped_counts.agg(F.sum("cnt").alias("cnt")),
                files=processed_files.union(files.select(processed_files.columns)),
            )
        return new_file_count
