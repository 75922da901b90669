"""Exact substring deduplication with a corpus-wide suffix array, keeping first occurrences.

1. Filter out text that cannot be part of a repeat (``repeat_candidates``).
2. Parse the rest into phrases from anchor to anchor (``anchors``) and sort the suffixes with the
   difference cover algorithm (``suffix_array``). This gives a sparse suffix array of the bytes,
   sampled at the anchors and about twenty times smaller than the full one.
3. Compare adjacent suffixes. Two windows are equal if the suffixes at their first anchors
   share a long enough prefix and the few bytes before those anchors match.

The result is exact: text is removed only after a byte comparison. See Lee et al., "Deduplicating
training data makes language models better", 2022.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.anchors import MIN_WINDOW, max_anchor_gap, fingerprint_bytes
from logloom.llm.arrays import distinct_records, mix64, decompress_array
from logloom.llm.documents import (
    KEY_COLUMNS,
    nest_rows,
    document_id,
    document_key,
    unnest_rows,
    document_text,
)
from logloom.llm.exchange import MESSAGE_SCHEMA, Exchange
from logloom.llm.repeat_candidates import build_candidate_blocks, decode_block
from logloom.llm.sample_sort import RecordOrder, SampleSort, encode_sort_keys
from logloom.llm.spans import (
    SPAN_DTYPE,
    SPAN_LIST_TYPE,
    SPAN_SCHEMA,
    merge_ranges,
    spans_to_columns,
    merge_spans_by_document,
    to_document_spans,
)
from logloom.llm.suffix_array import compute_suffix_ranks
from logloom.llm.tasks import Columns, map_rows, map_values
from logloom.scratch import materialize, workspace


def _entry_dtype(window: int) -> np.dtype:
    """Return the dtype of a suffix array entry: rank, anchor (as an empty span) and context."""
    context = [
        ("least_lead", "i4"),
        ("most_lead", "i4"),
        ("before", "u1", max_anchor_gap(window)),
        ("after", "u1", window),
    ]
    return np.dtype([("rank", "i8"), ("anchor", SPAN_DTYPE), ("context", context)])


def _extract_phrases(
    window: int, _block: int, data: bytes, stretches: bytes
) -> np.ndarray:
    return decode_block(data, stretches, window)[0].phrases()


def _suffix_sort_keys(block: int, compressed_ranks: bytes) -> np.ndarray:
    """Build rank-ordered sort keys, salted so that equal suffixes can be split across partitions."""
    ranks = decompress_array(compressed_ranks, np.int64)
    return encode_sort_keys(
        ranks, mix64(mix64(np.arange(len(ranks), dtype=np.uint64)) + block)
    )


def _emit_suffix_entries(
    window: int,
    exchange: Exchange,
    splitters: np.ndarray,
    block: int,
    data: bytes,
    stretches: bytes,
    ranks: bytes,
) -> Iterator[Columns]:
    """Send a block's entries to their suffix array partitions.

    Entries are deduplicated by context, keeping the first. The rest are known repeats, so only
    their spans are sent, encoded as entries with a non-empty span.
    """
    texts, spans = decode_block(data, stretches, window)
    groups = texts.windows
    entries = np.empty(len(groups.anchor), exchange.dtype)
    entries["rank"] = decompress_array(ranks, np.int64)[groups.anchor]
    entries["anchor"] = to_document_spans(
        spans[groups.text], groups.place, groups.place
    )
    context = entries["context"]
    context["least_lead"], context["most_lead"] = groups.least_lead, groups.most_lead
    context["before"], context["after"] = texts.bytes_before(), texts.bytes_after()

    first_indices, _ = distinct_records(context)
    sort_keys = _suffix_sort_keys(block, ranks)[groups.anchor[first_indices]]
    yield exchange.send(
        block, entries.take(first_indices), np.searchsorted(splitters, sort_keys)
    )
    ranges = (
        np.delete(column, first_indices)
        for column in (groups.text, *texts.covered_bytes())
    )
    text_indices, starts, ends = merge_ranges(*ranges)
    repeats = np.zeros(len(text_indices), exchange.dtype)
    repeats["anchor"] = to_document_spans(spans[text_indices], starts, ends)
    yield exchange.send(block, repeats, np.full(len(repeats), block % exchange.buckets))


def _prefix_classes(rows: np.ndarray, order: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a function that groups byte rows by a prefix of a given length, with IDs from 0.

    Uses the longest common prefix (LCP) of adjacent rows in ``order``, which must sort the rows.
    """
    sorted_rows = rows[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    lcp, inverse_order = np.insert(lcp, 0, rows.shape[1]), np.argsort(order)
    return lambda length: np.cumsum(lcp < length)[inverse_order]


def _find_partition_repeats(
    window: int, _partition: int, entries: np.ndarray
) -> Iterator[Columns]:
    """Yield the repeated spans in one suffix array partition.

    If a window's prefix class touches a partition boundary, its first local occurrence may have
    an earlier copy in another partition. Its span is emitted with its bytes in ``contested``.
    """
    is_known_repeat = entries["anchor"]["length"] > 0
    known_repeats, entries = entries["anchor"][is_known_repeat], entries.compress(
        ~is_known_repeat
    )
    entries = entries.take(
        np.lexsort([entries["anchor"][name] for name in ("start", *KEY_COLUMNS[::-1])])
    )
    anchors = entries["anchor"]
    context = entries["context"]
    min_lead, max_lead, before = (
        context[name].copy() for name in context.dtype.names[:3]
    )
    classes_after = _prefix_classes(context["after"], np.argsort(entries["rank"]))
    classes_before = _prefix_classes(
        before, np.argsort(before.view(f"S{before.shape[1]}")[:, 0])
    )

    # All windows of an anchor overlap, so its repeated windows merge into a single span.
    starts, ends = np.zeros((2, len(entries)), np.int64)
    for lead in range(max_anchor_gap(window)):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        class_ids = classes_after(window - lead)
        first_indices, _ = distinct_records(
            class_ids[rows] << 32 | classes_before(lead)[rows]
        )
        repeats = np.delete(rows, first_indices)
        originals = rows[first_indices]
        starts[repeats], ends[repeats] = -lead, np.maximum(ends[repeats], window - lead)
        boundary = originals[
            (class_ids[originals] == 0)
            | (class_ids[originals] == class_ids.max(initial=0))
        ]
        if len(boundary):
            contents = np.hstack(
                [before[boundary, :lead][:, ::-1], context["after"][boundary]]
            )[:, :window]
            boundary_spans = to_document_spans(anchors[boundary], -lead, window - lead)
            yield *spans_to_columns(boundary_spans), list(map(bytes, contents))
    spans = np.append(known_repeats, to_document_spans(anchors, starts, ends)[ends > 0])
    yield *spans_to_columns(spans), pa.nulls(len(spans), pa.binary())


def _resolve_boundary_repeats(spans: DataFrame) -> DataFrame:
    """Drop the first occurrence of each boundary window. Each partition emits at most one copy."""
    copy_number = F.row_number().over(
        Window.partitionBy("contested").orderBy(*KEY_COLUMNS, "start")
    )
    boundary_spans = spans.filter(F.isnotnull("contested")).withColumn(
        "copy_number", copy_number
    )
    duplicates = boundary_spans.filter("copy_number > 1").drop("copy_number")
    return spans.filter(F.isnull("contested")).unionByName(duplicates)


def find_repeats(
    docs: DataFrame, window: int = 100, *, task_records: int = 1 << 18
) -> DataFrame:
    """Return the key and maximal repeated UTF-8 byte ``spans`` of each document with repeats.

    A byte is repeated if it lies in a substring of ``window`` bytes that also starts earlier, in
    the same document or one with a smaller ID. Substrings may overlap but never cross documents.
    Each task holds about ``task_records`` suffixes at a time. See ``logloom.llm.documents`` for
    edge cases; in particular, a duplicate row does not count as a repeat of itself.
    """
    if window < MIN_WINDOW:
        raise ValueError(
            f"The window must have at least {MIN_WINDOW} bytes, not {window}"
        )
    texts = docs.select(*document_key(), document_text().cast("binary").alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    with workspace(docs.sparkSession) as work:
        sorter = SampleSort(work, task_records)
        blocks = build_candidate_blocks(texts, total_bytes, window, task_records, work)
        phrase_ranks = sorter.rank(
            blocks, partial(_extract_phrases, window), RecordOrder.of_bytes(window)
        )
        # Each phrase adds at least one byte to the first fingerprint, so this many cover a window.
        ranks = compute_suffix_ranks(
            phrase_ranks, window - fingerprint_bytes(window), sorter
        )

        splitters = sorter.splitters(ranks, _suffix_sort_keys, RecordOrder.of_bytes(16))
        exchange = Exchange(_entry_dtype(window), len(splitters) + 1)
        ranked = blocks.rows.join(ranks.rows.hint("merge"), "block")
        entries = map_rows(
            ranked,
            partial(_emit_suffix_entries, window, exchange, splitters),
            MESSAGE_SCHEMA,
        )
        find_in_partition = partial(_find_partition_repeats, window)
        spans = exchange.receive(
            entries, find_in_partition, f"{SPAN_SCHEMA}, contested binary"
        )
        return materialize(
            merge_spans_by_document(
                _resolve_boundary_repeats(work.table(spans)), total_bytes
            )
        )


def _remove_spans(text: Column, *, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside the ranges in the ``spans`` column."""

    def remove_from_row(content: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["start"] + span["length"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        chunks = (content[start:end] for start, end in zip(starts, ends))
        if whole_characters:
            chunks = (chunk.decode(errors="ignore").encode() for chunk in chunks)
        return b"".join(chunks)

    def remove_from_batch(rows: pa.Array) -> list[bytes | None]:
        return [
            remove_from_row(**row.as_py()) if row.is_valid else None for row in rows
        ]

    content = text.cast("binary")
    affected = F.when(F.isnotnull("spans"), F.struct(content.alias("content"), "spans"))
    return F.coalesce(map_values(affected, remove_from_batch, "binary"), content)


def build_repeat_report(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row."""
    rows = docs.select(*document_key(), document_id(), document_text()).join(
        repeats, KEY_COLUMNS, "left"
    )
    return rows.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(SPAN_LIST_TYPE)).alias("spans"),
        _remove_spans(F.col("text"), whole_characters=False).alias("kept"),
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove repeated spans from ``text`` and drop rows whose text is entirely repeated.

    A character partly covered by a span is removed in full. Null and empty texts are unchanged.
    """
    rows = nest_rows(docs).join(repeats, KEY_COLUMNS, "left")
    covers_full_text = F.get("spans", 0)["length"] == F.octet_length("row.text")
    is_fully_repeated = F.isnotnull("spans") & covers_full_text
    deduped = _remove_spans(F.col("row.text"), whole_characters=True).cast("string")
    return unnest_rows(
        rows.filter(~is_fully_repeated).withColumn(
            "row", rows["row"].withField("text", deduped)
        )
    )
