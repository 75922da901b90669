"""Tests for columns sampled from bounded, strided dictionary ranges."""

import pytest

from logloom.functions.domains import Joined, Word, WordRange
from logloom.operators.generation import (
    generate_columns,
    build_required_word_pool,
    build_pattern_domain,
)
from logloom.plans.generation import ORDER_COLUMNS, generate_table_from_ranges
from logloom.sources.tables import create_literal_df
from tests import expected
from tests.support import assert_uniform, collect_rows, table_rows


@pytest.fixture
def words(spark):
    rows = [("letters", word) for word in ["a", "B", "b", "c", "d" * 300]]
    return create_literal_df(spark, rows, "dict_name string, word string")


def expected_slice(word_counts: dict, word_range: WordRange) -> list[str]:
    key = str if word_range.case_sensitive else str.lower
    matches = (
        (key(word), word)
        for word in word_counts[word_range.dictionary].elements()
        if len(word) <= word_range.max_length
        and key(word_range.lower) <= key(word) <= key(word_range.upper)
    )
    return [word for _, word in sorted(matches)[:: word_range.stride]]


def test_order_columns_are_sampled_uniformly_from_their_ranges(spark, data_dir):
    table = generate_table_from_ranges(spark, data_dir).toArrow().to_pydict()
    order_keys = sorted(order["o_orderkey"] for order in table_rows(data_dir, "orders"))
    assert sorted(table.pop("o_orderkey")) == order_keys
    assert_uniform(table.pop("quantity"), range(100, 1001, 7))
    for column, samples in table.items():
        expected_words = expected_slice(
            expected.count_stored_words(data_dir), ORDER_COLUMNS[column]
        )
        assert set(samples) == set(expected_words)
        assert_uniform(samples, expected_words)


def test_ranges_share_pool_with_full_dictionaries_and_use_own_max_length(spark, words):
    domains = {
        "whole": Word("letters"),
        "odd": Joined(
            "#", WordRange("letters", stride=2, max_length=300, case_sensitive=False)
        ),
    }
    pool = build_required_word_pool(words, domains.values())
    _, whole, odd = zip(
        *collect_rows(generate_columns(spark.range(200), ["id"], domains, pool))
    )
    assert (set(whole), set(odd)) == (
        {"a", "B", "b", "c"},
        {"#a", "#b", "#" + "d" * 300},
    )


@pytest.mark.parametrize(
    "wanted", [WordRange("unknown"), WordRange("letters", "x", "z")]
)
def test_empty_word_range_raises(words, wanted):
    with pytest.raises(ValueError, match="Unknown or empty"):
        build_required_word_pool(words, [wanted])


def test_bounds_validation_respects_case_sensitivity():
    WordRange("letters", "a", "B", case_sensitive=False)
    with pytest.raises(ValueError, match="ascending bounds"):
        WordRange("letters", "a", "B")


def test_pattern_quantifiers_accept_any_number_of_digits(spark):
    domains = {
        "text": build_pattern_domain(spark, "a{0000000000000000000002,000000000002}")
    }
    assert generate_columns(spark.range(1), ["id"], domains).first().text == "aa"
