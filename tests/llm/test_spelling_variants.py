"""Tests for spelling variant detection against a brute-force all-pairs reference."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.llm import spelling_variants
from logloom.llm.sorted_scan import SortedWordList
from logloom.llm.spelling_variants import (
    count_vocabulary,
    group_spellings,
    extract_letter_words,
    find_similar_words,
)
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def _is_spelling_variant(first: str, second: str) -> bool:
    short, long = sorted((first, second), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _reference_clusters(counts: dict[str, int], ratio: int) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if _is_spelling_variant(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def _create_vocabulary_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "word string, n bigint")
    )


def _generate_dense_counts() -> dict[str, int]:
    """Generate word counts over a small alphabet so most words have neighbors; counts often tie."""
    rng = random.Random(7)
    words = (
        "".join(rng.choices("aaaaéé🙂ｚ", k=rng.randint(0, 9))) for _ in range(1200)
    )
    return {word: 3 ** rng.randint(0, 9) for word in words}


@settings(deadline=None)
@given(
    st.lists(st.sets(st.text("ab🙂", max_size=6), min_size=1), min_size=1, max_size=3)
)
def test_sorted_scan_finds_similar_pairs_within_each_range(ranges):
    entries = [
        (range_id, word)
        for range_id, words in enumerate(ranges)
        for word in sorted(words)
    ]
    range_ids, words = zip(*entries)
    pairs = SortedWordList(
        pa.array(words), np.diff(range_ids, prepend=-1) > 0
    ).near_pairs()
    assert sorted(map(tuple, pairs.T.tolist())) == [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if range_ids[i] == range_ids[j] and _is_spelling_variant(words[i], words[j])
    ]


def test_group_spellings_matches_brute_force_reference(spark, either_scale):
    counts = _generate_dense_counts()
    expected = _reference_clusters(counts, 3)
    assert any(parent != root for _, parent, root, *_ in expected if parent)
    assert_same_rows(
        group_spellings(_create_vocabulary_df(spark, counts.items()), ratio=3), expected
    )


def test_skewed_range_is_split_without_losing_or_duplicating_pairs(spark):
    words = [
        "commonprefix" + "".join(suffix)
        for n in (7, 8, 9)
        for suffix in product("ab", repeat=n)
    ]
    vocabulary_df = _create_vocabulary_df(spark, [(word, 1) for word in words])
    entries_df = spelling_variants._build_sharded_entries(
        vocabulary_df.select("word", "n"), 40
    )
    assert (
        entries_df.groupBy("shard").count().agg(F.max("count")).first()[0]
        < len(words) / 2
    )
    pairs = collect_rows(
        find_similar_words(vocabulary_df, shard_entries=40).select("word", "other")
    )
    assert sorted(map(sorted, pairs)) == sorted(
        sorted(pair) for pair in combinations(words, 2) if _is_spelling_variant(*pair)
    )


def test_extracts_latin_letter_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLIERS, Écoliers-écoliers few 12345678"),
        (1, "WONDERFUL"),
        (None, "wonderful"),
    ]
    vocabulary_df = count_vocabulary(
        extract_letter_words(create_corpus_df(spark, [*rows, (2, None), (3, "")]))
    )
    assert_same_rows(vocabulary_df, [("Écoliers", 2), ("wonderful", 2)])


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 2000
    rows = [
        (long_word, 20),
        (long_word, 20),
        (long_word[1:], 4),
        (None, 5),
        ("x", None),
        ("y", 0),
    ]
    expected = [
        (long_word, None, long_word, 40, 1, None),
        (long_word[1:], long_word, long_word, 4, 1, 40),
    ]
    assert_same_rows(group_spellings(_create_vocabulary_df(spark, rows)), expected)
    vocabulary_df = count_vocabulary(
        extract_letter_words(create_corpus_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        group_spellings(vocabulary_df),
        _reference_clusters(dict(collect_rows(vocabulary_df)), 10),
    )


def test_handles_empty_corpus_and_rejects_invalid_ratio(spark):
    vocabulary_df = count_vocabulary(extract_letter_words(create_corpus_df(spark, [])))
    assert group_spellings(vocabulary_df).collect() == []
    with pytest.raises(ValueError):
        group_spellings(vocabulary_df, ratio=1)
