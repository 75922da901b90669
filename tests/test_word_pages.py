"""Tests for word lookup by position in page files on local and remote filesystems."""

from unittest.mock import patch

from pyarrow import fs
from pyspark.sql import functions as F

from logloom.sources import task_files
from logloom.sources.tables import create_literal_df
from logloom.sources.word_pages import WordPages
from tests.support import assert_same_rows, evaluate_column_function


def test_lookup_spans_pages_and_preserves_nulls(spark):
    pages = WordPages(
        spark.range(600_000).selectExpr("id AS position", "concat('é', id) AS word")
    )
    positions = [599_999, 0, None, 262_144, 262_143, 524_288, 7]
    words = [None if position is None else f"é{position}" for position in positions]
    assert evaluate_column_function(spark, pages.word_at, positions, "bigint") == dict(
        zip(positions, words)
    )
    position_arrays_df = create_literal_df(
        spark, zip([positions, [], None, [None], [7, 7]]), "at array<bigint>"
    )
    assert_same_rows(
        position_arrays_df.coalesce(1).select(pages.words_at(F.col("at"))),
        zip([words, [], None, [None], ["é7", "é7"]]),
    )


def test_memory_maps_remote_file_via_local_copy(tmp_path):
    (tmp_path / "page").write_bytes(b"some words")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with patch.object(task_files, "_locate", return_value=(remote_fs, "page")):
        assert task_files.memory_map_file("store:/page").to_pybytes() == b"some words"
