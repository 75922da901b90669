"""Pack related documents into training sequences using BM25 retrieval.

Each context window starts with a seed document and is filled with unused neighbours from all index
shards, by descending score. The document that overflows is split, and its remainder seeds the next
window in the chain. Chains are built in parallel, so one index scan serves all their seeds. See
Staniszewski et al., "Structured packing in LLM training improves long context utilization", 2023.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.documents import document_id, document_text
from logloom.llm.retrieval import COUNT_TYPE, postings, get_term_dtype
from logloom.llm.tasks import Columns, map_batches
from logloom.llm.token_files import ids_crc32
from logloom.llm.tokens import DocumentEncoder
from logloom.llm.window_filling import fill_windows
from logloom.scratch import new_scratch_path, store_table

_SEGMENT_WINDOWS = 32
_SEGMENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}
_SEGMENT_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, size bigint, n_terms bigint,"
    " ids binary, terms binary, counts binary"
)
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one slice of ``values`` per pair of consecutive bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _encode_segments(
    docs: DataFrame, encoder: DocumentEncoder, id_dtype: np.dtype, max_tokens: int
) -> DataFrame:
    """Encode documents as keyed segments of token ids and term counts, splitting long documents."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, ids, bounds in encoder.encode(batches):
            ids, sizes = ids.astype(id_dtype), np.diff(bounds)
            doc_idx = np.arange(len(sizes)).repeat(-(-sizes // max_tokens))
            starts = (
                np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            ) * max_tokens
            offsets = np.append(bounds[doc_idx] + starts, len(ids))
            segment_idx, terms, counts = postings(np.split(ids, offsets[1:-1]))
            term_offsets = np.searchsorted(
                segment_idx, np.arange(len(offsets), dtype=segment_idx.dtype)
            )
            yield (
                batch["doc_id"].take(doc_idx),
                sizes[doc_idx],
                starts,
                np.diff(offsets),
                np.diff(term_offsets),
                _to_binary_array(ids, offsets),
                _to_binary_array(terms, term_offsets),
                _to_binary_array(counts.astype(COUNT_TYPE), term_offsets),
            )

    encoded_df = map_batches(
        docs.select(document_id(), document_text()), encode_batches, _SEGMENT_SCHEMA
    )
    derived_columns = {
        "checksum": F.xxhash64("ids"),
        "key": F.monotonically_increasing_id(),
    }
    return encoded_df.withColumns(derived_columns)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    *,
    window: int = 2048,
    chain_windows: int = 8,
    shard_tokens: int = 1 << 23,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per chunk.

    ``doc_id`` and ``doc_tokens`` describe the document, ``start`` and ``length`` locate the chunk
    within it, and ``sequence_id`` and ``offset`` give its output position. Rows also include
    ``ids_crc32`` and, if ``with_ids`` is set, ``ids``. Every token belongs to exactly one chunk,
    and sequence ids have gaps between chains. All terms are indexed, and a seed's query uses each
    of its distinct terms.

    There is one chain per ``chain_windows`` windows, and packing takes about that many iterations.
    A single chain always selects the top-scoring unused document. Multiple chains compete for
    documents, and a seed that loses one falls back to a lower-ranked match. Every seed is scored
    against all unused documents, so scoring is quadratic in corpus size. Each task holds about
    ``shard_tokens`` tokens of the index.

    Every row is packed, including duplicates and rows with a null id. Null or empty text encodes to
    just the end-of-document token. Score ties are broken by the smallest id, and other columns are
    ignored. The result is independent of row order and partitioning.
    """
    if min(window, chain_windows, shard_tokens) < 1:
        raise ValueError("window, chain_windows and shard_tokens must be positive")
    id_limit = encoder.id_limit()
    id_dtype = get_term_dtype(id_limit)
    max_tokens = min(window * _SEGMENT_WINDOWS, np.iinfo(COUNT_TYPE).max)
    encoded_df = _encode_segments(docs, encoder, id_dtype, max_tokens)
    segments = store_table(
        encoded_df,
        new_scratch_path(docs.sparkSession, "segments"),
        _SEGMENT_WRITE_OPTIONS,
    )
    layout = fill_windows(segments, id_limit, window, chain_windows, shard_tokens)

    def build_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = [
                np.frombuffer(id_bytes.as_buffer(), id_dtype)
                for id_bytes in batch["ids"]
            ]
            yield (
                *batch.select(["doc_id", "start", "length"]).columns,
                list(map(ids_crc32, ids)),
                *batch.select(["doc_tokens", "sequence_id", "offset"]).columns,
                *(
                    [[chunk_ids.astype(np.int32) for chunk_ids in ids]]
                    if with_ids
                    else []
                ),
            )

    bytes_per_id = id_dtype.itemsize
    chunk_start = F.col("skipped")
    ids_slice = F.col("ids").substr(
        chunk_start * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    tokens = segments.select("key", "doc_id", "doc_tokens", "start", "ids")
    chunks = tokens.join(layout, "key").withColumns(
        {"start": F.col("start") + chunk_start, "ids": ids_slice}
    )
    schema = f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA
    return map_batches(chunks, build_chunk_rows, schema)


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate chunks into ``sequence_id, n_tokens, input_ids`` rows.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )
    num_tokens = F.size("ids")
    pad_length = F.when(F.bit_count(num_tokens) == 1, 0).otherwise(window - num_tokens)
    padded = F.concat("ids", F.array_repeat(F.lit(pad_id), pad_length))
    return sequences.select(
        "sequence_id", num_tokens.alias("n_tokens"), padded.alias("input_ids")
    )
