"""Utilities for document byte ranges (spans), stored as arrays or DataFrame rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.documents import KEY_COLUMNS
from logloom.llm.tasks import Columns, map_values
from logloom.scratch import limit_partitions

SPAN_DTYPE = np.dtype(
    [("doc_no", "i8"), ("text_hash", "i8"), ("start", "i4"), ("length", "i4")]
)
SPAN_SCHEMA = "doc_no bigint, text_hash bigint, start int, length int"
SPAN_LIST_TYPE = "array<struct<start: int, length: int>>"
TEXT_BYTES_PER_TASK = 16 << 20


def spans_to_columns(spans: np.ndarray) -> Columns:
    return [np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names]


def to_document_spans(
    parent_spans: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert ranges relative to ``parent_spans`` into document-relative spans."""
    spans = parent_spans.copy()
    spans["start"] += starts
    spans["length"] = ends - starts
    return spans


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per group, returning them sorted by group and start."""
    base = group_ids.astype(np.int64) << 32
    start_keys = np.sort(base + starts)
    end_keys = np.sort(base + ends)
    is_first = np.ones(len(start_keys), bool)
    is_first[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_first]
    end_keys = end_keys[np.roll(is_first, -1)]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def _merge_span_lists(lists: pa.ListArray) -> pa.ListArray:
    starts, lengths = map(np.asarray, lists.flatten().flatten())
    rows = np.arange(len(lists)).repeat(pc.list_value_length(lists))
    rows, starts, ends = merge_ranges(rows, starts, starts + lengths)
    fields = [starts.astype(np.int32), (ends - starts).astype(np.int32)]
    offsets = np.searchsorted(rows, np.arange(len(lists) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "length"])
    )


def merge_spans_by_document(spans: DataFrame, corpus_bytes: int) -> DataFrame:
    """Return each document's key and sorted ``spans``, merging overlapping or adjacent ones."""
    doc_spans = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    doc_spans = limit_partitions(doc_spans, corpus_bytes, TEXT_BYTES_PER_TASK)
    return doc_spans.withColumn(
        "spans", map_values(F.col("spans"), _merge_span_lists, SPAN_LIST_TYPE)
    )
