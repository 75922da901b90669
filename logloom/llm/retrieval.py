"""BM25 search over a sharded inverted index. Each seed is scored against every shard.

Each task indexes one shard and streams the stored queries against it, which avoids replicating
either side through a shuffle. It also selects the best candidate seeds for each of its documents,
so its output scales with the shard size rather than the number of seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.score_tiles import ClusterLayout, ScoreMatrix, TiledWeights
from logloom.llm.tasks import Columns, concat_text_bytes, map_batches, map_groups
from logloom.scratch import Workspace
from logloom.sources.task_files import open_file

# Storage dtype for per-document term frequencies.
COUNT_TYPE = np.dtype(np.uint16)

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_SCORES_PER_BATCH = 1 << 23
_QUERIES_PER_FILE = 1 << 16
_MAX_QUERIES_PER_BATCH = 1 << 12
_QUERY_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}
_CANDIDATE_SCHEMA = (
    "chain bigint, end bigint, score float, rank bigint, lot bigint,"
    " number bigint, key bigint, size bigint, shard bigint"
)
_CLAIM_FIELDS = [
    ("chain", "i8"),
    ("end", "i8"),
    ("score", "f4"),
    ("rank", "i8"),
    ("lot", "i8"),
]
_CLAIM = np.dtype([*_CLAIM_FIELDS, ("document", "i8"), ("fit", "f8")])


def get_term_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype that fits the vocabulary's token IDs, which are used as terms."""
    return np.min_scalar_type(vocab_size)


def _unpack_arrays(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of raw arrays, returning the values and the row index of each value."""
    data, offsets = concat_text_bytes(packed)
    row_indices = np.arange(len(packed), dtype=np.int32).repeat(
        np.diff(offsets) // dtype.itemsize
    )
    return data.view(dtype), row_indices


@dataclass(frozen=True)
class CorpusWeights:
    """Corpus-level BM25 statistics, with one IDF value (``rarity``) per vocabulary term.

    Weights are quantized to multiples of ``unit``, so sums are order-independent and preserve ties.
    """

    rarity: np.ndarray
    mean_length: float
    unit: float = 2.0**-32
    score_type: type = np.float64

    @classmethod
    def of(cls, doc_freqs: np.ndarray, num_docs: int, num_tokens: int) -> CorpusWeights:
        odds = (num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)
        return cls(np.log1p(odds), num_tokens / max(num_docs, 1))

    @classmethod
    def measure(
        cls, docs: DataFrame, vocab_size: int, num_docs: int, num_tokens: int
    ) -> CorpusWeights:
        """Compute weights from document frequencies. Each row must list its distinct ``terms``."""

        def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            doc_freqs = np.zeros(vocab_size, np.int64)
            for batch in batches:
                terms = concat_text_bytes(batch["terms"])[0].view(
                    get_term_dtype(vocab_size)
                )
                doc_freqs += np.bincount(terms, minlength=vocab_size)
            seen_terms = np.flatnonzero(doc_freqs)
            yield seen_terms, doc_freqs[seen_terms]

        partial_counts = map_batches(
            docs.select("terms"), count_doc_freqs, "term bigint, holders bigint"
        )
        seen_terms, totals = map(
            np.asarray, partial_counts.groupBy("term").sum("holders").toArrow().columns
        )
        doc_freqs = np.zeros(vocab_size, np.int64)
        doc_freqs[seen_terms] = totals
        return cls.of(doc_freqs, num_docs, num_tokens)

    def in_single_precision(self, max_terms: int) -> CorpusWeights:
        """Return a float32 copy with the smallest unit at which ``max_terms`` weights sum exactly."""
        max_score = np.sort(self.rarity)[-max_terms:].sum() * (_K1 + 1)
        unit = 2.0 ** np.ceil(np.log2(max_score)) * float(np.finfo(np.float32).epsneg)
        return replace(self, unit=float(unit), score_type=np.float32)


def postings(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term and frequency of each posting, sorted by document and term."""
    terms = np.concatenate(documents)
    bits = int(terms.max()).bit_length()
    # Use the narrowest key dtype, which sorts about twice as fast.
    key_type = np.promote_types(np.min_scalar_type(len(documents) << bits), np.uint32)
    keys = (np.arange(len(documents), dtype=key_type) << bits).repeat(
        list(map(len, documents))
    )
    keys, counts = np.unique(keys | terms.astype(key_type), return_counts=True)
    return (
        (keys >> bits).astype(np.int32),
        (keys & ((1 << bits) - 1)).astype(terms.dtype),
        counts,
    )


class InvertedIndex:
    """Index of BM25 term weights for the documents in one shard."""

    def __init__(self, documents: list[np.ndarray], weights: CorpusWeights):
        self._invert(np.array(list(map(len, documents))), *postings(documents), weights)

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch, weights: CorpusWeights) -> InvertedIndex:
        """Build an index from document rows with ``size``, distinct ``terms`` and ``counts``."""
        terms, doc_indices = _unpack_arrays(
            rows["terms"], get_term_dtype(len(weights.rarity))
        )
        term_freqs = concat_text_bytes(rows["counts"])[0].view(COUNT_TYPE)
        index = cls.__new__(cls)
        index._invert(rows["size"].to_numpy(), doc_indices, terms, term_freqs, weights)
        return index

    def _invert(
        self,
        doc_lengths: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        term_freqs: np.ndarray,
        weights: CorpusWeights,
    ) -> None:
        length_norms = _K1 * (1 - _B + _B * doc_lengths / weights.mean_length)
        scaled_weights = term_freqs / (term_freqs + length_norms[doc_indices])
        scaled_weights *= (weights.rarity * (_K1 + 1) / weights.unit)[terms]
        quantized = np.rint(scaled_weights).astype(weights.score_type) * weights.unit
        self._tiled = TiledWeights(
            len(doc_lengths), doc_indices, terms, quantized, len(weights.rarity)
        )
        self.layout = self._tiled.layout

    def score_terms(
        self, terms: np.ndarray, query_indices: np.ndarray, num_queries: int
    ) -> ScoreMatrix:
        """Compute BM25 scores for flattened queries. The result is valid until the next call."""
        return self._tiled.sums(terms, query_indices, num_queries)

    def score_matrix(self, queries: list[np.ndarray]) -> np.ndarray:
        """Return a query-by-document matrix of BM25 scores. Each query's terms must be distinct."""
        query_indices = np.arange(len(queries)).repeat(list(map(len, queries)))
        scores = self.score_terms(np.concatenate(queries), query_indices, len(queries))
        return np.array([scores.of(query) for query in range(len(queries))])

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return each document's BM25 score for a single query."""
        return self.score_matrix([terms])[0]


class _CandidateAllocator:
    """Allocates a shard's documents to seeds, without replacement until all have been allocated.

    Long documents top nearly every ranking, and duplicate seeds share a ranking. With plain top-k
    retrieval, all seeds would compete for a few documents and most windows would stay empty.
    """

    def __init__(self, sizes: np.ndarray, layout: ClusterLayout):
        self._sizes = sizes[layout.documents].tolist()
        self._total = int(sizes.sum())
        self._layout = layout
        self._handicap = np.zeros(len(sizes), np.float32)

    def _offer(self, scores: np.ndarray, budget: int) -> set[int]:
        selected, budget = set(), min(budget, self._total)
        masked_scores = scores + self._handicap
        while budget > 0:
            best = self._layout.best(masked_scores)
            if masked_scores.item(best) < 0:
                self._handicap[:], masked_scores = 0, scores.copy()
                continue
            self._handicap[best] = masked_scores[best] = -np.inf
            budget -= 0 if best in selected else self._sizes[best]
            selected.add(best)
        selected.add(self._layout.best(scores))
        return selected

    def deal(
        self, scores: ScoreMatrix, budgets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Allocate candidates to ``seeds`` in order, returning parallel seed and document indices.

        Each seed gets its top document and enough of the best unallocated ones to fill its budget.
        """
        requests = zip(scores.rows[seeds].tolist(), budgets[seeds].tolist())
        allocations = [
            self._offer(scores.matrix[row], budget) for row, budget in requests
        ]
        columns = [column for selected in allocations for column in selected]
        return (
            seeds.repeat(list(map(len, allocations))),
            self._layout.documents[columns],
        )


def _rank_claims(candidates: np.ndarray) -> np.ndarray:
    """Return each candidate's 1-based rank within its chain, by descending score."""
    order = np.lexsort(
        (candidates["document"], -candidates["score"], candidates["chain"])
    )
    chains = candidates["chain"][order]
    return (np.arange(len(order)) - np.searchsorted(chains, chains) + 1)[
        np.argsort(order)
    ]


def _argmin_by_group(groups: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the indices of each group's minimum items, comparing ``keys`` lexicographically."""
    indices = np.arange(len(groups))
    for key in keys:
        group_ids, values = groups[indices], key[indices]
        group_mins = np.full(group_ids.max() + 1, values.max())
        np.minimum.at(group_mins, group_ids, values)
        indices = indices[values == group_mins[group_ids]]
    return indices


def _select_best_claims(candidates: np.ndarray) -> np.ndarray:
    """Keep the candidate with the best ``rank`` and the one with the best ``fit`` per document.

    Rank is unbiased across seeds, so all windows fill. Fit, the score normalized by the seed's total
    IDF, separates a relevant match from the many seeds that have no better match in this shard.
    """
    documents = candidates["document"]
    ranks = candidates["rank"]
    tiebreakers = candidates["lot"]
    by_rank = _argmin_by_group(documents, ranks, tiebreakers)
    by_fit = _argmin_by_group(documents, -candidates["fit"], ranks, tiebreakers)
    return candidates[np.union1d(by_rank, by_fit)]


def _read_query_batches(files: list[str], batch_size: int) -> Iterator[pa.RecordBatch]:
    """Batch up to ``batch_size`` queries across files, since each batch scans the whole shard."""
    pending: list[pa.RecordBatch] = []
    for path in files:
        with open_file(path) as source:
            for batch in parquet.ParquetFile(source).iter_batches(
                batch_size, use_threads=False
            ):
                if sum(map(len, pending)) + len(batch) > batch_size:
                    yield pa.concat_batches(pending)
                    pending = []
                pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def offer_neighbors(
    docs: DataFrame,
    num_shards: int,
    queries: DataFrame,
    max_queries: int,
    weights: CorpusWeights,
    work: Workspace,
) -> DataFrame:
    """Return ``_CANDIDATE_SCHEMA`` rows pairing each retrieved document with its best 1-2 seeds.

    ``docs`` has ``number, key, size, terms, counts``. Each query has a ``chain`` ID below
    ``max_queries``, the chain's ``end``, the seed's ``terms`` and its window's remaining token
    budget (``room``). ``rank`` orders a seed's candidates within a ``shard``, with score ties
    broken by lowest ``number``. The result must be evaluated before ``work`` is closed.
    """
    partitioned_queries = queries.repartition(
        max_queries // _QUERIES_PER_FILE + 1, "chain"
    )
    stored_queries = work.table(
        partitioned_queries.sortWithinPartitions("chain"), _QUERY_WRITE_OPTIONS
    )
    paths = sorted(map(unquote, stored_queries.inputFiles()))

    def search_shard(shard: pa.Table) -> Iterator[Columns]:
        (rows,) = shard.sort_by("number").combine_chunks().to_batches()
        index = InvertedIndex.of_rows(rows, weights)
        allocator = _CandidateAllocator(rows["size"].to_numpy(), index.layout)
        doc_hashes = rows["lot"].to_numpy()
        rows = rows.select(["number", "key", "size", "shard"])
        best_candidates = np.empty(0, _CLAIM)
        # Randomize the seed order per shard so that no seed is always allocated last.
        rng = np.random.default_rng(rows["number"][0].as_py())
        batch_size = min(_SCORES_PER_BATCH // len(rows) + 1, _MAX_QUERIES_PER_BATCH)
        for batch in _read_query_batches(paths, batch_size):
            terms, query_indices = _unpack_arrays(
                batch["terms"], get_term_dtype(len(weights.rarity))
            )
            scores = index.score_terms(terms, query_indices, len(batch))
            budgets = batch["room"].to_numpy()
            seeds, doc_indices = allocator.deal(
                scores, budgets, rng.permutation(len(batch))
            )
            candidates = np.empty(len(seeds), _CLAIM)
            for name in ("chain", "end"):
                candidates[name] = batch[name].to_numpy()[seeds]
            candidates["document"], candidates["score"] = doc_indices, scores.at(
                seeds, doc_indices
            )
            candidates["rank"] = _rank_claims(candidates)
            candidates["fit"] = (
                candidates["score"]
                / np.bincount(query_indices, weights.rarity[terms])[seeds]
            )
            # Break rank ties by hash so that neighbors are spread across duplicate seeds.
            candidates["lot"] = (
                doc_hashes[doc_indices] + candidates["chain"]
            ) % max_queries
            best_candidates = _select_best_claims(
                np.append(best_candidates, candidates)
            )
        candidate_columns = (
            np.ascontiguousarray(best_candidates[name]) for name, _ in _CLAIM_FIELDS
        )
        yield *candidate_columns, *rows.take(best_candidates["document"]).columns

    sharded = docs.withColumns(
        {"shard": F.pmod(F.xxhash64("number"), num_shards), "lot": F.hash("number")}
    )
    return map_groups(
        sharded.repartition(num_shards, "shard"),
        "shard",
        search_shard,
        _CANDIDATE_SCHEMA,
    )
