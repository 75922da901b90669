"""Build each text's set of word n-grams, ranked by corpus frequency with the rarest first.

N-grams are counted per block of texts and the partial counts are summed per hash bucket. Each block
then receives ranks only for its n-grams that occur in multiple texts. An n-gram is thus shuffled
once per block regardless of its frequency, and the many singletons are never sent back or stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import integer_divide
from logloom.llm.arrays import hash_bucket, group_indices_by_value, mix64
from logloom.llm.tasks import (
    Columns,
    sizes_to_offsets,
    map_batches,
    map_cogroups,
    map_groups,
    iter_text_batches,
)
from logloom.llm.words import get_positions_in_groups, split_words
from logloom.scratch import Workspace
from logloom.session import get_task_count

# Width of an n-gram hash. A rank stores the n-gram's frequency bin in the bits above the hash.
_NGRAM_HASH_BITS = 56
_BINS_PER_DOUBLING = 3
_BATCH_BYTES = 1 << 18
# Target size of a block and of a bucket, measured in bytes of source text.
_BLOCK_BYTES = _BUCKET_BYTES = 3 << 20
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as one flat array, with per-text offsets.

    A to Z are lower-cased. A text with words, but fewer than ``shingle_words``, yields one n-gram.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    sizes = np.diff(offsets)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
    )
    padded = np.insert(
        word_hashes[encoded.indices], offsets[1:].repeat(shingle_words), 0
    )
    windows = np.zeros(len(padded) - shingle_words, np.uint64)
    for position in range(shingle_words):
        windows = mix64(windows + padded[position : position + len(windows)])
    counts = np.maximum(sizes - shingle_words + 1, sizes > 0)
    starts = offsets[:-1] + shingle_words * np.arange(len(sizes))
    ngrams = windows[
        starts.repeat(counts) + get_positions_in_groups(counts)
    ] >> np.uint64(64 - _NGRAM_HASH_BITS)
    ngram_offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(ngram_offsets.tolist()):
        ngrams[start:stop].sort()
    is_new = np.r_[True, ngrams[1:] != ngrams[:-1], True]
    is_new[ngram_offsets] = True
    is_new = is_new[: len(ngrams)]
    return ngrams[is_new].view(np.int64), sizes_to_offsets(is_new)[ngram_offsets]


def _iter_ngrams_by_block(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        for block, rows in group_indices_by_value(batch["block"].to_numpy()):
            yield block, hash_shingles(batch["text"].take(rows), shingle_words)[0]


def _count_ngrams_by_block(
    shingle_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block, chunks in groupby(
        _iter_ngrams_by_block(shingle_words, batches), itemgetter(0)
    ):
        ngrams, counts = np.unique(
            np.concatenate([hashes for _, hashes in chunks]), return_counts=True
        )
        bucket_ids = hash_bucket(
            ngrams.view(np.uint64) << np.uint64(64 - _NGRAM_HASH_BITS), buckets
        )
        offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=buckets))
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (ngrams, counts.astype(np.int32))
        )
        yield bucket_ids[offsets[:-1]], np.full(len(offsets) - 1, block), *lists


def _rank_shared_ngrams(bucket: pa.Table) -> Iterator[Columns]:
    """Yield each block's ranks for the n-grams that occur in at least two texts."""
    ngrams, counts = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("grams", "counts")
    )
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    doc_counts = np.bincount(ngram_ids, counts)[ngram_ids]
    is_shared = doc_counts > 1
    freq_bins = (np.log2(doc_counts[is_shared]) * _BINS_PER_DOUBLING).astype(np.int64)
    ranks = freq_bins << _NGRAM_HASH_BITS | ngrams[is_shared]
    offsets = sizes_to_offsets(is_shared)[
        sizes_to_offsets(pc.list_value_length(bucket["grams"]).to_numpy())
    ]
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    yield bucket["block"].to_numpy()[nonempty_rows], pa.ListArray.from_arrays(
        offsets, ranks
    ).take(nonempty_rows)


def _build_block_shingle_sets(
    shingle_words: int, texts: pa.Table, answers: pa.Table
) -> Iterator[Columns]:
    batches = iter_text_batches(texts.to_batches(), _BATCH_BYTES)
    ngrams, offsets = zip(
        *(hash_shingles(batch["text"], shingle_words) for batch in batches)
    )
    sizes = np.concatenate(list(map(np.diff, offsets)))
    ranks = pc.list_flatten(answers["ranks"]).to_numpy()
    shared_hashes = pa.array(ranks & ((1 << _NGRAM_HASH_BITS) - 1))
    indices = (
        pc.index_in(np.concatenate(ngrams), shared_hashes).fill_null(-1).to_numpy()
    )
    shared_offsets = sizes_to_offsets(indices >= 0)[sizes_to_offsets(sizes)]
    shared_ranks = pa.ListArray.from_arrays(
        shared_offsets, ranks[indices[indices >= 0]]
    )
    yield texts["text_no"].to_numpy(), sizes, shared_ranks


def build_ranked_shingle_sets(
    texts: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return ``text_no, size, shared`` for materialized ``text_no, text`` rows sorted by number.

    ``size`` counts a text's distinct n-grams. ``shared`` holds the unsorted ranks of those that also
    occur in another text. A rank identifies one n-gram and increases with its document frequency.
    """
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    block = integer_divide(
        F.col("text_no"),
        max(num_texts * _BLOCK_BYTES // (total_bytes + num_texts + 1), 1),
    )
    blocks = texts.select(block.alias("block"), "text_no", "text")
    num_buckets = max(
        total_bytes // _BUCKET_BYTES, 2 * get_task_count(texts.sparkSession)
    )
    partial_counts = map_batches(
        blocks.drop("text_no"),
        partial(_count_ngrams_by_block, shingle_words, num_buckets),
        "bucket bigint, block bigint, grams array<bigint>, counts array<int>",
    )
    block_ranks = map_groups(
        partial_counts,
        "bucket",
        _rank_shared_ngrams,
        "block bigint, ranks array<bigint>",
    )
    return map_cogroups(
        blocks,
        workspace.table(block_ranks, _LARGE_ROW_WRITE_OPTIONS),
        ["block"],
        partial(_build_block_shingle_sets, shingle_words),
        "text_no bigint, size bigint, shared array<bigint>",
    )
