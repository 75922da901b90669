"""Tests for generating numeric values from integer-typed dictionaries."""

import re
from collections import defaultdict
from itertools import product

import pytest

from logloom.functions.domains import WordRange
from logloom.operators.generation import generate_columns, build_required_word_pool
from logloom.operators.integer_dictionaries import Bounds, IntegerDictionaries
from logloom.plans.generation import generate_dictionary_integers
from logloom.sources.dictionary_store import Dictionaries
from logloom.sources.tables import create_literal_df
from tests.support import assert_same_rows, assert_uniform, collect_rows, table_rows

INVALID_INTEGERS = [" 3", "2x", "", "4.0", "1" * 19, "٣", "5\n"]
WORDS_BY_DICTIONARY = {
    "Codes": ["007", "+7", "-1", "1", "20", "500", "6", "60", *INVALID_INTEGERS],
    "Texts": ["01"],
}


def make_dictionaries(spark, **value_types: str | None) -> Dictionaries:
    rows = [
        (name, word) for name, words in WORDS_BY_DICTIONARY.items() for word in words
    ]
    return Dictionaries(
        create_literal_df(spark, value_types.items(), "dict_name string, vtype string"),
        create_literal_df(spark, rows, "dict_name string, word string"),
    )


def test_entries_are_sliced_as_strings_and_sampled_as_integers(spark, either_scale):
    integer_dicts = IntegerDictionaries(
        make_dictionaries(spark, Codes="Integer", Empty="Integer", Texts="integer")
    )
    assert_same_rows(
        integer_dicts.set_aside(), [("Codes", word) for word in INVALID_INTEGERS]
    )
    columns = {
        "any": Bounds(),
        "some": Bounds("1", "6", stride=2),
        "none": Bounds("8", "9"),
    }
    samples = collect_rows(
        integer_dicts.draw_from_each(spark.range(4000), ["id"], columns).drop("id")
    )
    assert samples.count(("Empty", None, None, None)) == 4000 == len(samples) / 2
    assert_uniform(
        (row for row in samples if row[0] != "Empty"),
        product(["Codes"], [7, 7, -1, 1, 20, 500, 6, 60], [1, 500], [None]),
    )


def test_word_range_uses_value_type_declared_in_catalog(spark):
    dictionaries = make_dictionaries(spark, Codes="Integer", Texts=None)
    word_ranges = {"code": WordRange("Codes", "0", "01"), "text": WordRange("Texts")}
    columns = IntegerDictionaries(dictionaries).as_declared(word_ranges)
    pool = build_required_word_pool(dictionaries.words, columns.values())
    assert collect_rows(generate_columns(spark.range(1), ["id"], columns, pool)) == [
        (0, 7, "01")
    ]


def test_sampling_is_empty_without_integer_dictionaries_and_rejects_reversed_bounds(
    spark,
):
    df, columns = spark.range(3), {"drawn": Bounds()}
    sampled_df = IntegerDictionaries(make_dictionaries(spark)).draw_from_each(
        df, ["id"], columns
    )
    assert (sampled_df.dtypes[1:], sampled_df.count()) == (
        [("dict_name", "string"), ("drawn", "bigint")],
        0,
    )
    integer_dicts = IntegerDictionaries(make_dictionaries(spark, Codes="Integer"))
    with pytest.raises(ValueError, match="ascending"):
        integer_dicts.draw_from_each(df, ["id"], {"drawn": Bounds("6", "1")})


def test_every_order_samples_from_every_stored_integer_dictionary(spark, data_dir):
    catalog = table_rows(data_dir, "dictionary_catalog")
    names_by_id = {
        row["dict_id"]: row["dict_name"] for row in catalog if row["vtype"] == "Integer"
    }
    entries = defaultdict(list)
    for row in table_rows(data_dir, "dictionary_words"):
        if row["dict_id"] in names_by_id and re.fullmatch(
            "[+-]?[0-9]{1,18}", row["word"]
        ):
            entries[names_by_id[row["dict_id"]]].append(row["word"])
    samples = collect_rows(generate_dictionary_integers(spark, data_dir))
    order_keys = (row["o_orderkey"] for row in table_rows(data_dir, "orders"))
    assert entries and sorted(row[:2] for row in samples) == sorted(
        product(order_keys, names_by_id.values())
    )
    for name in names_by_id.values():
        sliced_words = sorted(word for word in entries[name] if "1" <= word <= "6")[::2]
        for column_index, words in ((2, entries[name]), (3, sliced_words)):
            sampled_values = (row[column_index] for row in samples if row[1] == name)
            assert_uniform(sampled_values, list(map(int, words)) or [None])
