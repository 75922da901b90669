"""Test the quality classifier's held-out accuracy and kernel approximation."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import queries
from logloom.llm.quality import (
    QualityModel,
    document_statistics,
    fit_isotonic_curve,
    measure,
    train_quality_model,
)
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table_rows

CLEAN_DOCS = [(n, generate_text(n, 40 + n)) for n in range(60)]
# Synthetic low-quality documents.
SPAM_DOCS = [(100 + n, "BUY!! NOW$$ " * (20 + n)) for n in range(30)]
LABELS = [*((n, 1) for n, _ in CLEAN_DOCS), *((n, 0) for n, _ in SPAM_DOCS)]


def train(spark, rows, labels):
    labels_df = with_conflicting_columns(
        create_literal_df(spark, labels, "doc_id bigint, quality int")
    )
    return train_quality_model(
        document_statistics(create_corpus_df(spark, rows)), labels_df
    )


def scores(spark, model, rows):
    statistics = document_statistics(create_corpus_df(spark, rows))
    return [
        score
        for (score,) in collect_rows(
            statistics.select(model.score(F.col("statistics")))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark,
        CLEAN_DOCS + SPAM_DOCS + EDGE_CASE_ROWS,
        [*LABELS, (0, 1), (None, 0), (1, None), (777, 0)],
    )


def test_predicts_held_out_labels(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(data_dir, "labels")
    }
    rows = collect_rows(queries.quality_scores(spark, data_dir))
    assert len(rows) == len(table_rows(data_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in rows
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_aggregated_normal_equations_match_direct_ridge_fit(model):
    features = model.features(
        np.array([measure(text.encode()) for _, text in CLEAN_DOCS + SPAM_DOCS])
    )
    regularized_gram = features.T @ features + 0.03 * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(
        regularized_gram, features.T @ [label for _, label in LABELS]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-7)


def test_scores_match_leave_one_out_refitting(spark, model):
    features = model.features(
        np.array([measure(text.encode()) for _, text in CLEAN_DOCS + SPAM_DOCS])
    )
    labels = np.array([label for _, label in LABELS])

    def fit_ridge(mask: np.ndarray) -> np.ndarray:
        kernel = features[mask] @ features[mask].T + 0.03 * np.eye(mask.sum())
        return features[mask].T @ np.linalg.solve(kernel, labels[mask])

    held_out_scores = [
        row @ fit_ridge(mask)
        for row, mask in zip(features, ~np.eye(len(labels), dtype=bool))
    ]
    curve = fit_isotonic_curve(
        [(score, label, 1) for score, label in sorted(zip(held_out_scores, labels))]
    )
    assert model.curve_scores == pytest.approx(curve[0])

    mixed_rows = [
        (n, f"{generate_text(n, 60 - 3 * n)} {'BUY!! NOW$$ ' * n}") for n in range(20)
    ]
    mixed_features = model.features(
        np.array([measure(text.encode()) for _, text in mixed_rows])
    )
    expected = np.interp(mixed_features @ fit_ridge(labels >= 0), *curve)
    assert scores(spark, model, mixed_rows) == pytest.approx(expected, abs=1e-6)


def test_features_approximate_gaussian_kernel(model):
    points = np.array([measure(text.encode()) for _, text in CLEAN_DOCS + SPAM_DOCS])
    scaled = points / (np.maximum(points.std(axis=0), 0.05) * 5.0)
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    fourier_features = model.features(points)[:, :-1]
    assert np.abs(fourier_features @ fourier_features.T - kernel).max() < 0.15


def test_scores_edge_cases_and_filter_keeps_high_quality_rows_intact(spark, model):
    edge_case_scores = scores(spark, model, EDGE_CASE_ROWS)
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    expected = [
        (500, generate_text(500, 70)),
        (500, generate_text(500, 70)),
        (None, generate_text(501, 70)),
    ]
    docs = create_corpus_df(spark, [*expected, *SPAM_DOCS, (502, None)])
    assert model.keep_good(docs).columns == docs.columns
    assert_same_rows(model.keep_good(docs).select("doc_id", "text"), expected)


def test_measure_includes_end_of_long_text():
    text = generate_text(1, 30_000).encode()
    assert measure(text + b" $$$").symbols > measure(text).symbols


def test_scores_are_neutral_without_training_examples(spark):
    assert scores(spark, train(spark, [], []), CLEAN_DOCS[:2]) == [0.5, 0.5]
    assert scores(spark, train(spark, CLEAN_DOCS[:1], LABELS), SPAM_DOCS[:1]) == [1]
    assert scores(spark, train(spark, CLEAN_DOCS, []), []) == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = QualityModel.load(spark, str(tmp_path))
    assert scores(spark, loaded, EDGE_CASE_ROWS) == scores(spark, model, EDGE_CASE_ROWS)


def test_isotonic_calibration_pools_adjacent_violators():
    bins = [(0.0, 0, 2), (1.0, 2, 2), (4.0, 1, 4), (2.0, 1, 1)]
    curve_scores, probabilities = fit_isotonic_curve(bins)
    assert list(curve_scores) == [0, 5 / 6, 2] and list(probabilities) == [0, 0.5, 1]
