"""Filter out text that cannot be part of a repeat before sorting suffixes.

A duplicate window contains a duplicate fingerprint, or ``mark`` (see ``logloom.llm.anchors``).
Fingerprint hashes are counted, and only the segments around repeated ones are kept. A hash
collision lets more text through the filter but does not change the result.

Each downstream sort shuffles a block's distinct records only once. Segments are therefore
partitioned by minimum fingerprint, which copies of a passage tend to share, not by document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.anchors import AnchoredTexts, max_anchor_gap
from logloom.llm.arrays import (
    distinct_records,
    hash_bucket,
    compress_array,
    decompress_array,
)
from logloom.llm.documents import KEY_COLUMNS
from logloom.llm.exchange import MESSAGE_SCHEMA, Blocks, Exchange
from logloom.llm.spans import (
    SPAN_DTYPE,
    SPAN_SCHEMA,
    TEXT_BYTES_PER_TASK,
    merge_ranges,
    spans_to_columns,
    merge_spans_by_document,
    to_document_spans,
)
from logloom.llm.tasks import (
    Columns,
    sizes_to_offsets,
    concat_text_bytes,
    map_batches,
    iter_text_batches,
)
from logloom.scratch import Workspace, limit_partitions
from logloom.session import get_task_count

# A fingerprint hash and the span of its windows. Hash 0 is a sentinel for "known to be repeated".
_OCCURRENCE_DTYPE = np.dtype([("mark", "u8"), ("span", SPAN_DTYPE)])
_OCCURRENCES_PER_BUCKET = 1 << 19
_BUCKETS_PER_CORE = 2
_BATCH_BYTES = 8 << 20
_SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, text binary, least_mark bigint"
_BLOCK_SCHEMA = "data binary, stretches binary, size bigint"


def _emit_occurrences(
    batch: pa.RecordBatch, window: int, exchange: Exchange
) -> Columns:
    """Build shuffle messages for a batch's distinct fingerprints and known repeated spans."""
    texts = AnchoredTexts(*concat_text_bytes(batch["text"]), window)
    documents = np.zeros(len(batch), SPAN_DTYPE)
    for name in KEY_COLUMNS:
        documents[name] = batch[name].to_numpy()
    hashes = texts.mark_hashes()
    ranges = (texts.windows.text, *texts.covered_bytes())
    first_indices, group_ids = distinct_records(hashes)
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    repeats = merge_ranges(*(column[is_repeated] for column in ranges))
    doc_indices, starts, ends = (
        np.append(col[first_indices], extra) for col, extra in zip(ranges, repeats)
    )
    occurrences = np.zeros(len(doc_indices), _OCCURRENCE_DTYPE)
    occurrences["mark"][: len(first_indices)] = hashes[first_indices]
    occurrences["span"] = to_document_spans(documents[doc_indices], starts, ends)
    shuffle_keys = np.append(
        hashes[first_indices], documents["text_hash"][repeats[0]].view(np.uint64)
    )
    sender = batch["text_hash"][0].as_py()
    return exchange.send(
        sender, occurrences, hash_bucket(shuffle_keys, exchange.buckets)
    )


def _find_repeated_occurrences(
    _bucket: int, occurrences: np.ndarray
) -> Iterator[Columns]:
    _, group_ids = distinct_records(occurrences["mark"])
    is_repeated = (np.bincount(group_ids)[group_ids] > 1) | (occurrences["mark"] == 0)
    yield spans_to_columns(occurrences["span"][is_repeated])


def _find_candidate_spans(texts: DataFrame, total_bytes: int, window: int) -> DataFrame:
    expected_fingerprints = 2 * total_bytes // max_anchor_gap(window)
    min_buckets = _BUCKETS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(expected_fingerprints // _OCCURRENCES_PER_BUCKET, min_buckets)
    exchange = Exchange(_OCCURRENCE_DTYPE, num_buckets)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _emit_occurrences(batch, window, exchange)
            for batch in iter_text_batches(batches, _BATCH_BYTES)
        )

    # Task output depends on batch contents, so sort the rows to keep retries deterministic.
    occurrences = map_batches(
        texts.sortWithinPartitions(*KEY_COLUMNS), emit_messages, MESSAGE_SCHEMA
    )
    repeated = exchange.receive(occurrences, _find_repeated_occurrences, SPAN_SCHEMA)
    return merge_spans_by_document(repeated, total_bytes)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], window: int, max_windows: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield candidate spans with their bytes, splitting long ones so every window stays intact."""
    for batch in batches:
        for row in zip(*(batch[name] for name in (*KEY_COLUMNS, "text", "spans"))):
            doc_no, text_hash, text, spans = (value.as_py() for value in row)
            for span in spans:
                end = span["start"] + span["length"]
                for start in range(span["start"], end - window + 1, max_windows):
                    content = text[start : min(start + max_windows + window - 1, end)]
                    yield (doc_no, text_hash, start, len(content)), content


def _batch_segments(
    segments: Iterable[tuple], target_bytes: int
) -> Iterator[list[tuple]]:
    """Batch consecutive segments, flushing each batch once it reaches ``target_bytes``."""
    batch, batch_bytes = [], 0
    for span, content in segments:
        batch.append((span, content))
        batch_bytes += len(content)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _concat_segments(segments: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' concatenated bytes and their spans."""
    data = np.frombuffer(b"".join(content for _, content in segments), np.uint8)
    return data, np.array([span for span, _ in segments], SPAN_DTYPE)


def _segments_to_rows(segments: list[tuple], window: int) -> Columns:
    """Build ``_SEGMENT_SCHEMA`` rows. Each segment has a full window, and thus a fingerprint."""
    data, spans = _concat_segments(segments)
    texts = AnchoredTexts(data, sizes_to_offsets(spans["length"]), window)
    first_indices = np.searchsorted(texts.windows.text, np.arange(len(spans)))
    min_hashes = np.minimum.reduceat(texts.mark_hashes().view(np.int64), first_indices)
    return *spans_to_columns(spans), [content for _, content in segments], min_hashes


def _rows_to_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    for batch in batches:
        for row in zip(*(batch[name] for name in (*SPAN_DTYPE.names, "text"))):
            *span, content = (value.as_py() for value in row)
            yield tuple(span), content


def _segments_to_blocks(
    segments: list[tuple], window: int, max_anchors: int
) -> Iterator[Columns]:
    """Encode segments as one block, or several for anchor-dense text such as a run of one letter."""
    data, spans = _concat_segments(segments)
    num_anchors = len(
        AnchoredTexts(data, sizes_to_offsets(spans["length"]), window).anchors
    )
    if num_anchors <= max_anchors or len(segments) == 1:
        yield [compress_array(data)], [compress_array(spans)], [num_anchors]
    else:
        yield from _segments_to_blocks(
            segments[: len(segments) // 2], window, max_anchors
        )
        yield from _segments_to_blocks(
            segments[len(segments) // 2 :], window, max_anchors
        )


def build_candidate_blocks(
    texts: DataFrame,
    total_bytes: int,
    window: int,
    anchors_per_block: int,
    work: Workspace,
) -> Blocks:
    """Build blocks covering every potentially repeated window of ``texts`` (key, binary text).

    Each block has the ``data`` and ``stretches`` columns read by ``decode_block``. Its size is its
    anchor count, which is capped at roughly ``anchors_per_block``.
    """
    block_bytes = anchors_per_block * max_anchor_gap(window) // 3

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment_batch in _batch_segments(
            _iter_segments(batches, window, anchors_per_block), block_bytes
        ):
            yield _segments_to_rows(segment_batch, window)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment_batch in _batch_segments(_rows_to_segments(batches), block_bytes):
            yield from _segments_to_blocks(
                sorted(segment_batch), window, anchors_per_block
            )

    spans = work.table(_find_candidate_spans(texts, total_bytes, window))
    candidates = texts.dropDuplicates(KEY_COLUMNS).join(spans, KEY_COLUMNS)
    segments = map_batches(candidates, extract_segments, _SEGMENT_SCHEMA)
    # Unlike repartition, rebalance lets Spark split a partition skewed by a heavily repeated passage.
    num_partitions = max(
        total_bytes // TEXT_BYTES_PER_TASK + 1, get_task_count(texts.sparkSession)
    )
    rebalanced = segments.hint("rebalance", num_partitions, "least_mark")
    rebalanced = limit_partitions(rebalanced, total_bytes, TEXT_BYTES_PER_TASK)
    sorted_segments = rebalanced.sortWithinPartitions(
        "least_mark", *KEY_COLUMNS, "start"
    )
    return Blocks.store(map_batches(sorted_segments, build_blocks, _BLOCK_SCHEMA), work)


def decode_block(
    data: bytes, compressed_spans: bytes, window: int
) -> tuple[AnchoredTexts, np.ndarray]:
    """Return a block's texts and their spans in the source documents, in corpus order."""
    spans = decompress_array(compressed_spans, SPAN_DTYPE)
    return (
        AnchoredTexts(
            decompress_array(data, np.uint8), sizes_to_offsets(spans["length"]), window
        ),
        spans,
    )
