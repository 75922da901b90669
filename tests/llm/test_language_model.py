"""Test stupid backoff scores against a recursive, dictionary-based reference implementation."""

import math
import string
from collections import Counter

import pytest

from logloom.llm import exchange, queries
from logloom.llm.language_model import NgramModel
from logloom.sources.filesystem import Folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, collect_rows, stages_run


def words_of(text):
    stripped = (word.strip(string.punctuation) for word in (text or "").lower().split())
    return [word for word in stripped if word]


def count_ngrams(texts, order):
    """Count all n-grams up to ``order``. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[start : start + n])
        for words in map(words_of, texts)
        for n in range(order + 1)
        for start in range(len(words) - max(n, 1) + 1)
    )


def reference_scores(rows, counts, order, *, leave_out=False):
    def score_ngram(ngram, held_out_counts):
        ngram_count, context_count = (
            counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
        )
        if ngram_count or len(ngram) == 1:
            return 0, math.log(max(ngram_count, 1) / max(context_count, 1))
        backoffs, lower_order_score = score_ngram(ngram[1:], held_out_counts)
        return backoffs + 1, math.log(0.4) + lower_order_score

    for doc_id, text in rows:
        words, held_out_counts = words_of(text), count_ngrams([text] * leave_out, order)
        word_scores = [
            score_ngram(tuple(words[max(n - order, 0) : n]), held_out_counts)
            for n in range(1, len(words) + 1)
        ]
        backoffs, total = sum(count for count, _ in word_scores), sum(
            score for _, score in word_scores
        )
        yield doc_id, len(words), backoffs, total, (
            math.exp(-total / len(words)) if words else None
        )


def assert_scores(actual_df, expected):
    def sort_key(row):
        return repr(row[:3]), row[3]

    pairs = zip(
        sorted(collect_rows(actual_df), key=sort_key),
        sorted(expected, key=sort_key),
        strict=True,
    )
    for row, expected_row in pairs:
        assert row == pytest.approx(expected_row)


def test_stored_documents_match_leave_one_out_reference(spark, data_dir):
    rows = read_documents(data_dir)
    counts = count_ngrams([text for _, text in rows], 3)
    expected = reference_scores(rows, counts, 3, leave_out=True)
    assert_scores(queries.backoff_scores(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], [(1, "alone")], []]
)
def test_edge_case_corpora_match_reference(spark, rows):
    expected = reference_scores(
        rows, count_ngrams([text for _, text in rows], 2), 2, leave_out=True
    )
    assert_scores(
        NgramModel.score_against_rest(create_corpus_df(spark, rows), order=2), expected
    )


def test_leave_one_out_scoring_shuffles_ngrams_once(spark, tmp_path):
    docs = create_corpus_df(spark, [(n, generate_text(n, 2000)) for n in range(30)])
    with stages_run(spark) as training_stages:
        NgramModel.train(docs, str(tmp_path / "model"))
    with stages_run(spark) as scoring_stages:
        NgramModel.score_against_rest(docs)
    training_bytes, scoring_bytes = (
        sum(s.shuffleWriteBytes() for s in stages)
        for stages in (training_stages, scoring_stages)
    )
    assert scoring_bytes < 1.7 * training_bytes


def test_count_tables_are_deleted_before_score_aggregation(spark, monkeypatch):
    def has_count_tables(model, *_args, **_kwargs):
        return Folder(spark, model.path).exists("order-1")

    monkeypatch.setattr(NgramModel, "_score", has_count_tables)
    assert (
        NgramModel.score_against_rest(
            create_corpus_df(spark, [(1, "a b"), (2, "a")]), order=1
        )
        is False
    )


def test_leave_one_out_scores_edge_cases_with_multi_hop_exchange(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MOST_PARCELS_PER_SENDER", 2)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "the " * 500),
        (1, "the the end"),
        (None, generate_text(9005, 30)),
    ]
    expected = reference_scores(
        rows, count_ngrams([text for _, text in rows], 3), 3, leave_out=True
    )
    assert_scores(
        NgramModel.score_against_rest(create_corpus_df(spark, rows)), expected
    )


def test_saved_model_scores_new_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exchange, "MOST_PARCELS_PER_SENDER", 2)
    training_texts = [generate_text(n, 300) for n in range(10)] + [
        "The cat sat. The cat ran!"
    ]
    NgramModel.train(
        create_corpus_df(spark, enumerate(training_texts)),
        path := str(tmp_path / "model"),
        order=4,
    )
    rows = [
        (1, generate_text(3, 100)),
        (2, generate_text(77, 100)),
        (3, "the CAT sat, the unknown cat"),
        (4, ""),
    ]
    model = NgramModel.load(spark, path)
    counts = count_ngrams(training_texts, 4)
    assert_scores(
        model.score(create_corpus_df(spark, rows)), reference_scores(rows, counts, 4)
    )
    bigram_counts = [(count,) for ngram, count in counts.items() if len(ngram) == 2]
    assert_same_rows(model.counts(spark, 2).select("count"), bigram_counts)
