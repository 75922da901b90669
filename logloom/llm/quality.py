"""Document quality classifier: kernel ridge regression on text statistics, with calibration.

Random Fourier features approximate a Gaussian kernel, so training only needs to aggregate partial
sums per partition. See Rahimi and Recht, "Random features for large-scale kernel machines", 2007.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.documents import document_id, document_text
from logloom.llm.tasks import Columns, as_matrix, map_batches, map_groups, map_values
from logloom.scratch import workspace
from logloom.sources.filesystem import Folder

ACCEPTANCE_THRESHOLD = 0.5

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    set(string.punctuation) - set(_PROSE_PUNCTUATION),
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES]
)
_SHORT_WORD_BYTES = 3

# Floor the standard deviation so that scaling a low-variance statistic does not amplify noise.
_MIN_STDDEV = 0.05
# Regression targets are 0 and 1. Calibration clips scores to this range and bins them by 0.001.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_BINS = 1000
_MODEL_FILE = "quality_model.json"


class TextStatistics(NamedTuple):
    """Language-agnostic input features for the classifier; all zero for text with no words."""

    log_words: float = 0.0
    log_word_length: float = 0.0
    log_line_words: float = 0.0
    short_words: float = 0.0
    distinct_words: float = 0.0
    commonest_word: float = 0.0
    stuttered_words: float = 0.0
    distinct_lines: float = 0.0
    finished_lines: float = 0.0
    capitals: float = 0.0
    digits: float = 0.0
    prose_marks: float = 0.0
    symbols: float = 0.0


def measure(text: bytes) -> TextStatistics:
    """Compute statistics over a full UTF-8 text. All fields except ``log_*`` are fractions."""
    words = text.split()
    if not words:
        return TextStatistics()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return TextStatistics(
        math.log1p(len(words)),
        math.log(word_lengths.sum() / len(words)),
        math.log(len(words) / len(lines)),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
        *(_BYTE_CLASS_MASKS @ byte_counts / len(text)).tolist(),
    )


def _statistics_column() -> Column:
    def compute_statistics(texts: pa.Array) -> list[TextStatistics]:
        return [measure(text.as_py()) for text in texts]

    return map_values(
        document_text().cast("binary"), compute_statistics, "array<double>"
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, statistics`` for each row, with values in ``TextStatistics`` field order."""
    return docs.select(document_id(), _statistics_column().alias("statistics"))


@dataclass(frozen=True)
class QualityModel:
    """Random Fourier feature parameters, ridge weights and an isotonic calibration curve."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return the Fourier features that approximate the kernel, followed by a bias column."""
        cosines = np.cos(statistics @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality. Text with no words scores 0."""

        def predict_proba(rows: pa.Array) -> np.ndarray:
            matrix = as_matrix(rows)
            # Unlike a matrix product, this sum does not depend on a row's position in its batch.
            ridge_scores = (self.features(matrix) * self.weights).sum(axis=1)
            calibrated = np.interp(ridge_scores, self.curve_scores, self.curve_chances)
            return np.where(matrix.any(axis=1), calibrated.clip(0, 1).round(9), 0.0)

        return map_values(statistics, predict_proba, "double")

    def keep_good(
        self, docs: DataFrame, min_score: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Keep rows whose full text scores at least ``min_score``. Null or empty text scores 0."""
        return docs.filter(self.score(_statistics_column()) >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {name: array.tolist() for name, array in asdict(self).items()}
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(arrays))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        arrays = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        return cls(**{name: np.array(values) for name, values in arrays.items()})


def _init_model(
    train_df: DataFrame, num_features: int, kernel_width: float, seed: int
) -> QualityModel:
    """Sample Gaussian kernel features, scaling each statistic by its standard deviation."""
    num_stats = len(TextStatistics._fields)
    stddevs = train_df.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(num_stats))
    ).first()
    scales = np.array([max(stddev or 0.0, _MIN_STDDEV) for stddev in stddevs])
    rng = np.random.default_rng(seed)
    return QualityModel(
        frequencies=rng.standard_normal((num_stats, num_features))
        / (scales[:, None] * kernel_width),
        phases=rng.uniform(0, 2 * math.pi, num_features),
        weights=np.zeros(num_features + 1),
        curve_scores=np.zeros(1),
        curve_chances=np.full(1, ACCEPTANCE_THRESHOLD),
    )


def _build_normal_equations(train_df: DataFrame, model: QualityModel) -> np.ndarray:
    """Build ``[X'X | X'y]`` from per-partition sums, merging each matrix row separately."""
    num_weights = len(model.weights)
    schema = "equation int, terms array<double>"

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((num_weights, num_weights + 1))
        for batch in batches:
            features = model.features(as_matrix(batch["statistics"]))
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        if sums.any():
            yield range(num_weights), list(sums)

    def merge_partial_sums(group: pa.Table) -> Iterator[Columns]:
        yield [group["equation"][0].as_py()], [as_matrix(group["terms"]).sum(axis=0)]

    partial_sums = map_batches(train_df, compute_partial_sums, schema)
    totals = map_groups(partial_sums, "equation", merge_partial_sums, schema)
    return as_matrix(totals.toArrow().sort_by("equation")["terms"])


def _leave_one_out_scores(
    train_df: DataFrame, model: QualityModel, gram_inverse: np.ndarray
) -> DataFrame:
    """Return the leave-one-out ``score`` and the ``label`` of each training example."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features = model.features(as_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = (features @ gram_inverse * features).sum(axis=1)
            scores = (features @ model.weights - leverage * labels) / (1 - leverage)
            yield scores.clip(*_SCORE_RANGE), labels

    return map_batches(train_df, score_batches, "score double, label double")


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ``(score sum, label sum, count)`` bins in ascending score order.

    Uses the pool adjacent violators algorithm. Returns the mean score and mean label of each pool,
    both monotonically increasing.
    """
    pools: list[np.ndarray] = []
    for score_bin in bins:
        pool = np.array(score_bin, float)
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    num_features: int = 384,
    kernel_width: float = 5.0,
    reg_param: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on all ``document_statistics`` rows labelled 0 or 1 in ``labels`` (doc_id, quality).

    ``kernel_width`` is in standard deviations of the statistics, and ``reg_param`` is the ridge
    penalty. Labels with a null in either column or no matching document are ignored, and multiple
    labels for one id are averaged. With no training examples, every text that has words scores 0.5.
    """
    if num_features < 1 or kernel_width <= 0 or reg_param <= 0:
        raise ValueError("features, kernel_width and ridge must be positive")
    targets = labels.groupBy(document_id()).agg(
        F.avg(F.col("quality").cast("int")).alias("label")
    )
    labelled_df = statistics.select("doc_id", "statistics").join(
        targets.dropna(), "doc_id"
    )
    with workspace(statistics.sparkSession) as scratch:
        train_df = scratch.table(labelled_df.select("statistics", "label"))
        model = _init_model(train_df, num_features, kernel_width, seed)
        if train_df.isEmpty():
            return model
        equations = _build_normal_equations(train_df, model)
        gram_inverse = np.linalg.inv(
            equations[:, :-1] + reg_param * np.eye(len(equations))
        )
        model = replace(model, weights=gram_inverse @ equations[:, -1])
        bins = (
            _leave_one_out_scores(train_df, model, gram_inverse)
            .groupBy(F.floor(F.col("score") * _SCORE_BINS))
            .agg(F.sum("score"), F.sum("label"), F.count("*"))
        )
        scores, probabilities = fit_isotonic_curve(
            [row[1:] for row in sorted(bins.collect())]
        )
    return replace(model, curve_scores=scores, curve_chances=probabilities)
