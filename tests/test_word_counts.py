"""Tests for batch, incremental and approximate word counts, and key-value aggregation."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from logloom.functions.text import space_tokens
from logloom.jobs.word_count import WordCountStore, count_words_in_folder, read_counts
from logloom.operators.word_counts import (
    count_words,
    sum_by_key,
    estimate_vocabulary_sizes,
)
from logloom.plans import corpus
from logloom.sources.tables import read_table, create_literal_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    table_rows,
    read_data_files,
)


@pytest.fixture
def texts(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one [1].txt").write_text("b a  A\n\n")
    (tmp_path / "in/two%20").write_text("a\tb a \r\n   ")
    return tmp_path / "in"


def count_words_by_file(data_dir: str) -> dict[int | None, Counter]:
    counts = defaultdict(Counter)
    for row in table_rows(data_dir, "text_lines"):
        for file_id in (row["file_id"], None):
            counts[file_id].update(re.findall(r"[^ \t\n\r\f]+", row["line"]))
    return counts


def test_space_tokenized_count_overwrites_and_sorts_output(spark, texts, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/old").write_text("old\t1\n")
    count_words_in_folder(
        spark, str(texts), str(tmp_path / "out"), space_tokens, files=None, replace=True
    )
    assert (
        b"".join(read_data_files(tmp_path / "out").values())
        == b"\t2\nA\t1\na\t2\na\tb\t1\nb\t1\n"
    )
    expected_counts = {"": 2, "A": 1, "a": 2, "a\tb": 1, "b": 1}
    assert_same_rows(read_counts(spark, str(tmp_path / "out")), expected_counts.items())


def test_whitespace_tokenized_count_writes_one_file_and_rejects_existing_output(
    spark, texts, tmp_path
):
    count_words_in_folder(spark, str(texts), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        count_words_in_folder(spark, str(texts), str(tmp_path / "out"), files=3)
    assert read_data_files(tmp_path / "out") == {"part-00000": b"A\t1\na\t3\nb\t2\n"}


def test_rejects_output_path_containing_input(spark, texts, tmp_path):
    with pytest.raises(ValueError, match="holds the input"):
        count_words_in_folder(
            spark, str(texts), str(tmp_path), files=None, replace=True
        )
    assert len(read_data_files(texts)) == 2


def test_count_words_shuffles_once_and_reads_one_column(spark, data_dir):
    plan = get_physical_plan(
        count_words(read_table(spark, data_dir, "text_lines"), "line")
    )
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_top_words_per_language_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(corpus.top_words_per_language(spark, data_dir)),
    )


def test_store_ingests_only_new_files_and_recovers_from_failure(spark, texts, tmp_path):
    store = WordCountStore(spark, str(tmp_path / "store"))
    assert store.add_new_files(str(texts)) == 2
    ingested_file = texts / "one [1].txt"
    original_stat = (texts / "one [1].txt").stat()
    ingested_file.write_text("not read")
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (texts / "three.gz").write_text("a c")
    with pytest.raises(Exception, match="three.gz"):
        store.add_new_files(str(texts))
    assert_same_rows(store.counts(), {"A": 1, "a": 3, "b": 2}.items())

    (texts / "three.gz").rename(texts / "three.txt")
    assert [store.add_new_files(str(texts)) for _ in range(2)] == [1, 0]
    assert store.merge_count() == 2
    assert_same_rows(
        store.growth(1), [("A", 1, 1), ("a", 3, 4), ("b", 2, 2), ("c", 0, 1)]
    )


def test_store_tracks_files_by_path_and_rejects_changed_content(spark, tmp_path):
    store = WordCountStore(spark, str(tmp_path / "store"))

    def write_and_ingest(day: str, text: str, mtime: int) -> int:
        (tmp_path / day).mkdir(exist_ok=True)
        (tmp_path / day / "part 0").write_text(text)
        os.utime(tmp_path / day / "part 0", (mtime, mtime))
        return store.add_new_files(str(tmp_path / day))

    assert [write_and_ingest("mon", "a b", 1), write_and_ingest("tue", "a c", 1)] == [
        1,
        1,
    ]
    assert write_and_ingest("tue", "a c", 2) == 0
    with pytest.raises(ValueError, match="has changed"):
        write_and_ingest("tue", "a d", 3)
    assert_same_rows(store.counts(), {"a": 2, "b": 1, "c": 1}.items())


def test_sum_by_key_handles_intermediate_overflow(spark):
    rows = [("", 2**63 - 1), ("", 5), ("", -10), (None, None)]
    sums_df = sum_by_key(
        create_literal_df(spark, rows, "key string, n bigint").coalesce(1), "key", "n"
    )
    assert_same_rows(sums_df, [("", 3, 2**63 - 6), (None, 1, None)])


def test_vocabulary_estimates_are_within_tolerance_and_word_counts_exact(
    spark, data_dir
):
    counts = count_words_by_file(data_dir)
    actual_rows = collect_rows(corpus.approx_vocabulary_size(spark, data_dir))
    assert len(actual_rows) == len(counts)
    for file_id, word_count, estimate in actual_rows:
        assert word_count == counts[file_id].total()
        assert estimate == pytest.approx(len(counts[file_id]), rel=0.05, abs=2)


def test_blank_file_has_zero_vocabulary_size(spark):
    blank_df = create_literal_df(spark, [(1, " "), (1, "")], "file_id int, line string")
    assert_same_rows(
        estimate_vocabulary_sizes(blank_df, "line", "file_id"),
        [(1, 0, 0), (None, 0, 0)],
    )


def test_finds_all_frequent_words_with_counts_within_error_bound(spark, data_dir):
    counts = count_words_by_file(data_dir)[None]
    actual_rows = collect_rows(corpus.approx_frequent_words(spark, data_dir))
    total = counts.total()
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in actual_rows
    }
    for word, estimate, total_words in actual_rows:
        assert total_words == total
        assert abs(estimate - counts[word]) <= total / 2000 <= counts[word]
