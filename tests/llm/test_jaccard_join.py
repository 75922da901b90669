"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import hashlib
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logloom.llm import jaccard_join, queries, queries_sql
from logloom.llm.jaccard_join import (
    JaccardRule,
    similarity_groups,
    similarity_join,
    suffix_bound,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def _shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def _reference_similar_pairs(rows, rule) -> dict[tuple[int, int], Fraction]:
    shingle_sets = [_shingles(text, rule.shingle_words) for _, text in rows]
    similarities = {
        (i, j): Fraction(
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]) or 1,
        )
        for i, j in combinations(range(len(rows)), 2)
    }
    return {
        pair: s
        for pair, s in similarities.items()
        if s >= Fraction(str(rule.similarity))
    }


def _reference_clusters(rows, rule=JaccardRule()) -> list[tuple]:
    clusters = [{idx} for idx in range(len(rows))]
    for i, j in _reference_similar_pairs(rows, rule):
        merged = clusters[i] | clusters[j]
        clusters = [
            merged if idx in merged else cluster for idx, cluster in enumerate(clusters)
        ]
    cluster_ids = (
        min({rows[idx][0] for idx in cluster} - {None}, default=None)
        for cluster in clusters
    )
    return [
        (i, len(_shingles(text, rule.shingle_words)), c)
        for (i, text), c in zip(rows, cluster_ids)
    ]


def _generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate texts by applying small edits to earlier ones, so similar pairs form chains."""
    rng = random.Random(seed)
    texts = [generate_text(n, 20 + 25 * n).split() for n in range(5)]
    while len(texts) < 250:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xXy", k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_suffix_filter_never_underestimates_overlap(first, second):
    bound = suffix_bound(np.array(sorted(first), int), np.array(sorted(second), int))
    assert len(first & second) <= bound <= min(len(first), len(second))


def test_suffix_filter_prunes_low_overlap_sets():
    assert suffix_bound(np.arange(100), np.arange(80, 180)) == 20


def test_clusters_match_brute_force(spark):
    rows = _generate_near_duplicates(1) + EDGE_CASE_ROWS
    rule = JaccardRule(tile_texts=4)
    assert_same_rows(
        similarity_groups(create_corpus_df(spark, rows), rule),
        _reference_clusters(rows, rule),
    )


def test_clusters_with_custom_rule_and_broadcast_disabled(spark, no_broadcast):
    rows = _generate_near_duplicates(2)
    rule = JaccardRule(shingle_words=2, similarity=0.9)
    assert_same_rows(
        similarity_groups(create_corpus_df(spark, rows), rule),
        _reference_clusters(rows, rule),
    )


def test_join_returns_each_similar_pair_of_distinct_texts_once(spark):
    rows = _generate_near_duplicates(3)
    rule = JaccardRule(similarity=0.7, tile_texts=4)
    edges, members = similarity_join(create_corpus_df(spark, rows), rule)
    text_hashes = [hashlib.sha256(text.encode()).digest() for _, text in rows]
    expected = {
        (*sorted((text_hashes[i], text_hashes[j])), float(similarity))
        for (i, j), similarity in _reference_similar_pairs(rows, rule).items()
        if text_hashes[i] != text_hashes[j]
    }
    assert sorted((*sorted(row[:2]), row[2]) for row in collect_rows(edges)) == sorted(
        expected
    )
    assert_same_rows(members, zip((doc_id for doc_id, _ in rows), text_hashes))


def test_handles_threshold_boundary_and_short_or_empty_texts(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        "A b",
        "a\tB ",
        "a b c",
    ]
    rows = list(enumerate([*texts, "É", "é", "", "", None]))
    expected = _reference_clusters(rows)
    assert [cluster_id for *_, cluster_id in expected] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert_same_rows(similarity_groups(create_corpus_df(spark, rows)), expected)


def test_large_cluster_verifies_few_candidate_pairs_without_duplicates(
    spark, monkeypatch
):
    verified_pairs = []
    original_links = jaccard_join._PrefixIndex.links

    def links_spy(index, candidates):
        verified_pairs.extend(collect_rows(candidates.select("text_no", "other_no")))
        return original_links(index, candidates)

    monkeypatch.setattr(jaccard_join._PrefixIndex, "links", links_spy)
    rows = [(n, f"{generate_text(1, 200)} own{n % 1500}") for n in range(3000)]
    assert {
        row.component_id
        for row in similarity_groups(create_corpus_df(spark, rows)).collect()
    } == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 3000


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3], [(1, "nothing shared")]])
def test_handles_corpora_without_candidate_pairs(spark, rows):
    assert_same_rows(
        similarity_groups(create_corpus_df(spark, rows)), _reference_clusters(rows)
    )


def test_rejects_invalid_rule_parameters():
    for invalid_kwargs in (
        {"similarity": 0},
        {"similarity": 1.1},
        {"shingle_words": 0},
    ):
        with pytest.raises(ValueError):
            JaccardRule(**invalid_kwargs)


def test_dataset_clusters_match_sql_reference(spark, data_dir):
    clusters = queries.jaccard_groups(spark, data_dir)
    assert_matches_sql(clusters, queries_sql.JACCARD_GROUPS, data_dir)
