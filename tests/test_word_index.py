"""Word positions persisted in the dictionary store let later runs skip sorting."""

import pytest

from logloom.functions.domains import NumberRange, Word, WordRange
from logloom.jobs.dictionary_sync import upsert_dictionaries
from logloom.operators import dictionary_slices, word_pool
from logloom.operators.generation import generate_columns, build_word_pool
from logloom.operators.log_generation import LogGenerator
from logloom.operators.shards import generate_shard_rows
from logloom.sources import word_index
from logloom.sources.dictionary_store import DictionaryStore
from logloom.sources.tables import create_literal_df
from logloom.sources.word_index import WordIndex
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_data_files,
)


def write_dictionaries(spark, store, **dictionaries) -> None:
    word_rows = [(name, word) for name, words in dictionaries.items() for word in words]
    names_df = create_literal_df(spark, zip(dictionaries), "dict_name string")
    upsert_dictionaries(
        store,
        names_df,
        create_literal_df(spark, word_rows, "dict_name string, word string"),
    )


@pytest.fixture
def store(spark, tmp_path) -> DictionaryStore:
    store = DictionaryStore(spark, str(tmp_path))
    last_names = [f"Name{n * 37 % 100}" for n in range(150)]
    write_dictionaries(
        spark,
        store,
        Lastnames=last_names,
        Firstnames=["b", "", "a", "b", "c" * 201],
        Empty=[],
    )
    return store


def test_second_run_skips_sort_and_generates_same_lines(
    spark, store, tmp_path, monkeypatch, either_scale
):
    def generate_lines(words):
        generator = LogGenerator(spark, '"%u %l"', words)
        return generator, collect_rows(
            generator.generate(generate_shard_rows(spark, 300, 2), ["row_no"])
        )

    _, unindexed_rows = generate_lines(store.read().words)
    LogGenerator(spark, '"%u"', WordIndex(spark, store))
    files_before = read_data_files(tmp_path)
    sort_helpers = (
        (word_index, "number_rows"),
        (word_pool, "number_rows"),
        (word_pool, "Window"),
    )
    for module, attr_name in sort_helpers:
        monkeypatch.delattr(module, attr_name)
    indexed_generator, indexed_rows = generate_lines(
        WordIndex(spark, DictionaryStore(spark, str(tmp_path)))
    )
    assert sorted(indexed_rows) == sorted(unindexed_rows)
    assert "Sort" not in get_physical_plan(indexed_generator.pool.words)
    assert read_data_files(tmp_path) == files_before


def test_indexed_ranges_are_sorted_once_and_yield_same_samples(
    spark, store, monkeypatch
):
    domains = {
        "whole": Word("Firstnames"),
        "part": WordRange(
            "Lastnames", "name2", "NAME7", stride=3, case_sensitive=False
        ),
        "no_number": NumberRange("Lastnames"),
        "unknown": WordRange("Unknown"),
    }

    def generate_samples(words):
        return generate_columns(
            spark.range(100), ["id"], domains, build_word_pool(words, domains.values())
        )

    unindexed_rows = collect_rows(generate_samples(store.read().words))
    build_word_pool(WordIndex(spark, store), domains.values())
    for module in word_index, word_pool, dictionary_slices:
        monkeypatch.delattr(module, "number_rows")
    assert_same_rows(generate_samples(WordIndex(spark, store)), unindexed_rows)


def test_range_index_uses_range_sort_order_and_refreshes_on_reload(spark, store):
    index = WordIndex(spark, store)
    word_range = WordRange("Firstnames", "a", case_sensitive=False)

    def read_positions():
        return index.open([], 200, [word_range]).words.drop("dict_name")

    assert_same_rows(read_positions(), [("a", 0), ("b", 1), ("b", 2)])
    write_dictionaries(spark, store, Firstnames=["Z", "y", "1"])
    assert_same_rows(read_positions(), [("y", 0), ("Z", 1)])


def test_reindexes_only_for_reloaded_dictionaries_or_new_length_limits(
    spark, store, tmp_path
):
    index = WordIndex(spark, store)
    names = ["Lastnames", "Firstnames", "Empty", "Unknown"]
    sizes = index.open(names, 200).sizes
    assert {name: sizes[name].word_count for name in sizes} == {
        "Lastnames": 150,
        "Firstnames": 4,
    }
    tables_before = set(tmp_path.glob("positions/words-*"))

    write_dictionaries(spark, store, Firstnames=["z", "yy"])
    words_df = index.open(names, 200).words
    first_names_df = words_df.filter("dict_name <> 'Lastnames'").drop("dict_name")
    assert_same_rows(first_names_df, [("yy", 0), ("z", 1)])
    [new_table] = set(tmp_path.glob("positions/words-*")) - tables_before
    assert (spark.read.parquet(str(new_table)).count(), words_df.count()) == (2, 152)
    assert_same_rows(index.open(names, 1).words, [("Firstnames", "z", 0)])
