"""Sum term weights for many query-document pairs, using tiles clustered by vocabulary.

Terms common to many queries and documents are cheapest to score with a dense matrix product; all
others are cheaper with postings lists. The common terms vary by language and topic, so queries and
documents are both clustered, and each pair of clusters gets its own product (a tile). Every term
of every pair is summed either way, so clustering affects only run time, never the scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from logloom.llm.tasks import sizes_to_offsets, slice_by_size, concat_text_bytes

# Terms shared by more than this fraction of a tile's query-document pairs use its dense product.
_DENSE_THRESHOLD = 1 / 1024
# Maximum weights stored across all tiles, and maximum cells in one dense batch of queries.
_KEPT_WEIGHTS, _ASKED_AT_ONCE = 1 << 25, 1 << 22
_POSTINGS_PER_BATCH = 1 << 15
# Number of frequent terms used as clustering features, and the cost ratio a split must stay below.
_TELLING_TERMS, _WORK_LEFT = 512, 0.85
_LEAST_CLUSTER, _MOST_HALVINGS = 256, 3
_POWER_ITERATIONS = 6
# Clusters are fitted on at most this many documents, then every document is assigned to one.
_CLUSTER_SAMPLE_SIZE = 1024
# Maximum outlier terms before a document counts as mixed, and the in-cluster document frequency
# below which a frequent term is an outlier.
_MOST_STRAYS, _STRAY_SHARE = 4, 1 / 20


def _bisect_by_principal_component(presence: np.ndarray) -> np.ndarray:
    """Return a mask splitting a term presence matrix's rows along the first principal component."""
    points = presence / np.sqrt(presence.sum(axis=1, keepdims=True) + 1)
    points -= points.mean(axis=0)
    direction = np.random.default_rng(0).standard_normal(points.shape[1], np.float32)
    for _ in range(_POWER_ITERATIONS):
        direction = (points @ direction) @ points
        direction /= np.linalg.norm(direction) or 1
    projections = points @ direction
    is_above = projections > 0
    if is_above.all() or not is_above.any():
        return is_above
    return (
        projections > (projections[is_above].mean() + projections[~is_above].mean()) / 2
    )


def _work(clusters: list[np.ndarray]) -> float:
    """Estimate the cost, in postings, of scoring all pairs of rows in the presence matrices."""
    pairs = product(
        [(cluster.sum(axis=0), len(cluster)) for cluster in clusters], repeat=2
    )
    return sum(
        np.minimum(a * b, m * n * _DENSE_THRESHOLD).sum() for (a, m), (b, n) in pairs
    )


def _count_outlier_terms(
    presence: np.ndarray, doc_freqs: np.ndarray, is_frequent: np.ndarray
) -> np.ndarray:
    """Count each row's frequent terms that are rare in a cluster with the given ``doc_freqs``."""
    return (
        presence @ ((doc_freqs < _STRAY_SHARE) & is_frequent).astype(presence.dtype).T
    )


def _bisect_recursively(
    presence: np.ndarray, min_size: float, max_depth: int
) -> list[np.ndarray]:
    """Recursively bisect the rows into clusters with different frequent terms.

    A split is evaluated on its leaf clusters, because each half may still mix vocabularies.
    """
    if not max_depth or len(presence) < 2 * min_size:
        return [presence]
    is_first = _bisect_by_principal_component(presence)
    halves = presence[is_first], presence[~is_first]
    if min(map(len, halves)) < min_size:
        return [presence]
    leaves = [
        leaf
        for half in halves
        for leaf in _bisect_recursively(half, min_size, max_depth - 1)
    ]
    is_frequent = presence.mean(axis=0) > _STRAY_SHARE
    inliers = [
        leaf[_count_outlier_terms(leaf, leaf.mean(axis=0), is_frequent) <= _MOST_STRAYS]
        for leaf in leaves
    ]
    inlier_ratio = sum(map(len, inliers)) / len(presence)
    return (
        leaves
        if _work(inliers) < _WORK_LEFT * inlier_ratio**2 * _work([presence])
        else [presence]
    )


def _build_term_lookup(terms: np.ndarray, vocab_size: int) -> np.ndarray:
    """Map each vocabulary term to its index in ``terms``, or to ``len(terms)`` if absent."""
    lookup = np.full(vocab_size, len(terms), np.int32)
    lookup[terms] = np.arange(len(terms))
    return lookup


def _cluster_documents(doc_ids: np.ndarray, terms: np.ndarray, size: int) -> np.ndarray:
    """Assign ``size`` documents to clusters from their postings, numbering the largest last.

    Mixed-vocabulary documents get a separate cluster so that they do not widen every dense product.
    """
    doc_counts = np.bincount(terms)
    top_terms = np.argsort(-doc_counts, kind="stable")[:_TELLING_TERMS]
    presence = np.zeros((size, len(top_terms) + 1), np.float32)
    presence.ravel()[
        doc_ids * np.intp(presence.shape[1])
        + _build_term_lookup(top_terms, len(doc_counts))[terms]
    ] = 1
    presence = presence[:, :-1]
    sample = np.random.default_rng(0).permutation(size)[:_CLUSTER_SAMPLE_SIZE]
    leaves = _bisect_recursively(
        presence[sample], _LEAST_CLUSTER * len(sample) / size, _MOST_HALVINGS
    )
    doc_freqs = np.array([leaf.mean(axis=0) for leaf in leaves])
    outlier_counts = _count_outlier_terms(
        presence, doc_freqs, doc_counts[top_terms] > size * _STRAY_SHARE
    )
    clusters = np.where(
        outlier_counts.min(axis=1) > _MOST_STRAYS,
        len(leaves),
        outlier_counts.argmin(axis=1),
    )
    _, clusters, sizes = np.unique(clusters, return_inverse=True, return_counts=True)
    return np.argsort(np.argsort(sizes, kind="stable"))[clusters].astype(np.int32)


class _Postings:
    """Postings lists of (column, weight) per cluster and term. ``spans`` delimits the clusters."""

    def __init__(
        self,
        spans: list[slice],
        columns: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        limit: int,
    ):
        sizes = [span.stop - span.start for span in spans]
        clusters = np.arange(len(spans), dtype=np.uint8).repeat(sizes)[columns]
        order = np.lexsort((terms, clusters))
        records = np.empty(
            len(order), [("column", np.int32), ("weight", weights.dtype)]
        )
        records["column"], records["weight"] = columns[order], weights[order]
        doc_counts = np.bincount(
            clusters * np.intp(limit) + terms, minlength=len(spans) * limit
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(doc_counts) * records.itemsize),
            pa.py_buffer(records),
        ]
        self._lists = pa.Array.from_buffers(pa.large_binary(), len(doc_counts), buffers)
        self._type = records.dtype
        self.spans = spans
        self.held = doc_counts.reshape(len(spans), limit)
        self.shares = self.held / np.array(sizes)[:, None]

    def _read(self, list_ids: np.ndarray) -> np.ndarray:
        return concat_text_bytes(self._lists.take(list_ids))[0].view(self._type)

    def add(self, matrix: np.ndarray, rows: np.ndarray, list_ids: np.ndarray) -> None:
        """Add each postings list, identified by its flat index in ``held``, to a matrix row."""
        sizes = self.held.ravel()[list_ids]
        for batch in slice_by_size(sizes, _POSTINGS_PER_BATCH):
            postings = self._read(list_ids[batch])
            cells = (rows[batch] * matrix.shape[1]).repeat(sizes[batch]) + postings[
                "column"
            ]
            np.add.at(matrix.ravel(), cells, postings["weight"])

    def matrix(self, cluster: int, terms: np.ndarray) -> np.ndarray:
        """Build the cluster's dense term-by-document weight matrix for ``terms``."""
        span = self.spans[cluster]
        postings = self._read(cluster * self.held.shape[1] + terms)
        matrix = np.zeros((len(terms), span.stop - span.start), self._type["weight"])
        starts = np.arange(len(terms)) * matrix.shape[1] - span.start
        matrix.ravel()[
            starts.repeat(self.held[cluster, terms]) + postings["column"]
        ] = postings["weight"]
        return matrix


class _TileBand:
    """One tile per document cluster, tuned for queries with roughly the given term frequencies."""

    def __init__(self, postings: _Postings, query_freqs: np.ndarray, max_terms: int):
        self._postings = postings
        self._is_listed = postings.held > 0
        dense_terms = []
        for pair_freqs, is_sparse in zip(
            query_freqs * postings.shares, self._is_listed
        ):
            terms = np.flatnonzero(pair_freqs > _DENSE_THRESHOLD)
            dense_terms.append(
                terms[np.argsort(-pair_freqs[terms], kind="stable")[:max_terms]]
            )
            is_sparse[dense_terms[-1]] = False
        self.spelled = np.unique(np.concatenate(dense_terms))
        self._row_of = _build_term_lookup(self.spelled, len(query_freqs))
        self._tiles = [
            (
                postings.spans[cluster],
                self._row_of[terms],
                postings.matrix(cluster, terms),
            )
            for cluster, terms in enumerate(dense_terms)
        ]
        self.products = sum(weights.size for *_, weights in self._tiles)
        self.listed = postings.held.sum(axis=0, where=self._is_listed, dtype=float)

    def fill(
        self, scores: np.ndarray, terms: np.ndarray, query_ids: np.ndarray
    ) -> None:
        """Fill ``scores`` in place, with one row per query."""
        presence = np.zeros((len(self.spelled) + 1, len(scores)), bool)
        presence.ravel()[
            self._row_of.take(terms) * np.intp(len(scores)) + query_ids
        ] = True
        for span, rows, weights in self._tiles:
            np.matmul(
                presence[rows].astype(scores.dtype).T, weights, out=scores[:, span]
            )
        for cluster, is_sparse in enumerate(self._is_listed):
            sparse_indices = np.flatnonzero(is_sparse.take(terms))
            self._postings.add(
                scores,
                query_ids[sparse_indices],
                cluster * len(is_sparse) + terms[sparse_indices],
            )


class ClusterLayout:
    """Mapping of documents to matrix columns, ordered by cluster and then by document."""

    def __init__(self, clusters: np.ndarray):
        self.documents = np.argsort(clusters, kind="stable")
        self.columns = np.argsort(self.documents)
        sizes = np.bincount(clusters)
        self.spans = [
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(sizes).tolist())
        ]
        self._stops = np.cumsum(sizes).repeat(sizes).tolist()

    def best(self, scores: np.ndarray) -> int:
        """Return the column of a row's highest score, breaking ties by earliest document."""
        best_column = int(scores.argmax())
        if self._stops[best_column] < len(scores):
            remaining = scores[self._stops[best_column] :]
            max_score = scores.item(best_column)
            if remaining.item(remaining.argmax()) == max_score:
                return int(self.columns[self.documents[scores == max_score].min()])
        return best_column


@dataclass(frozen=True)
class ScoreMatrix:
    """Scores in cluster order, with query-to-row and document-to-column mappings."""

    matrix: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def of(self, query_id: int) -> np.ndarray:
        """Return one query's scores in the original document order."""
        return self.matrix[self.rows[query_id]].take(self.columns, mode="clip")

    def at(self, query_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return self.matrix[self.rows[query_ids], self.columns[doc_ids]]


class TiledWeights:
    """Term weights for ``size`` documents and term ids below ``limit``, built from postings."""

    def __init__(
        self,
        size: int,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        limit: int,
    ):
        self.layout = ClusterLayout(_cluster_documents(doc_ids, terms, size))
        columns = self.layout.columns.astype(np.int32)[doc_ids]
        postings = _Postings(self.layout.spans, columns, terms, weights, limit)
        # Each band is tuned for queries that resemble one cluster's documents.
        max_terms = _KEPT_WEIGHTS // (size * len(postings.spans))
        self._bands = [
            _TileBand(postings, doc_freqs, max_terms) for doc_freqs in postings.shares
        ]
        self._matrix = np.empty((0, size), weights.dtype)

    def _cheapest(
        self, terms: np.ndarray, query_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Return the index of the lowest-cost band for each query."""
        dense_costs = [[band.products * _DENSE_THRESHOLD] for band in self._bands]
        sparse_costs = [
            np.bincount(query_ids, band.listed.take(terms), num_queries)
            for band in self._bands
        ]
        return np.argmin(np.add(dense_costs, sparse_costs), axis=0)

    def sums(
        self, terms: np.ndarray, query_ids: np.ndarray, num_queries: int
    ) -> ScoreMatrix:
        """Sum term weights per query and document. ``query_ids`` gives each term's query.

        The next call overwrites the result: the buffer is reused because allocation is slow.
        """
        terms = terms.astype(np.intp)
        query_ids = query_ids.astype(np.intp)
        band_ids = self._cheapest(terms, query_ids, num_queries)
        rows = np.argsort(np.argsort(band_ids, kind="stable"))
        if len(self._matrix) < num_queries:
            self._matrix = np.empty(
                (num_queries, self._matrix.shape[1]), self._matrix.dtype
            )
        matrix = self._matrix[:num_queries]
        query_ids = rows[query_ids]
        offsets = sizes_to_offsets(
            np.bincount(band_ids, minlength=len(self._bands))
        ).tolist()
        for band, (start, stop) in zip(self._bands, pairwise(offsets)):
            batch_size = _ASKED_AT_ONCE // (len(band.spelled) + 1) + 1
            for batch_start, batch_stop in pairwise(
                [*range(start, stop, batch_size), stop]
            ):
                indices = np.flatnonzero(
                    (query_ids >= batch_start) & (query_ids < batch_stop)
                )
                band.fill(
                    matrix[batch_start:batch_stop],
                    terms[indices],
                    query_ids[indices] - batch_start,
                )
        return ScoreMatrix(matrix, rows, self.layout.columns)
