"""Helpers for applying NumPy and Arrow functions to Spark batches and groups.

The functions passed here yield ``Columns``: one array or list for each field of the schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.session import get_task_count
from logloom.shipping import ship_library

Columns = Sequence[Any]

_GROUPS_PER_TASK = 16


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(columns), schema=schema) for columns in results if columns
    )


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def map_values(
    column: Column, func: Callable[[pa.Array], Any], data_type: str
) -> Column:
    """Apply ``func`` to ``column`` as a vectorized Arrow UDF that returns one value per row."""
    arrow_type = _prepare_arrow_schema(
        SparkSession.active(), f"value {data_type}"
    ).types[0]

    def compute(values: pa.Array) -> pa.Array:
        return pa.array(func(values), arrow_type)

    return F.arrow_udf(compute, data_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over its record batches."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(func(batches), arrow_schema)
        # Workers are reused, so release the freed memory that the Arrow and NumPy allocators hold.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values. Intended for rows that represent a file or block."""

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield from func(*(value.as_py() for value in values))

    return map_batches(df, process_rows, schema)


def _group_by_keys(df: DataFrame, keys: Sequence[str], groups: int) -> GroupedData:
    """Group by ``keys``, repartitioning if ``groups`` needs more tasks than the session default."""
    num_tasks = groups // _GROUPS_PER_TASK
    partitioned_df = (
        df.repartition(num_tasks, *keys)
        if num_tasks > get_task_count(df.sparkSession)
        else df
    )
    return partitioned_df.groupBy(*keys)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    groups: int = 0,
) -> DataFrame:
    """Group by ``key`` and call ``func`` on each group. The caller must keep groups small.

    ``groups`` is an estimated group count, used to keep tasks small regardless of session config.
    """
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(func(group), arrow_schema), arrow_schema
        )

    return _group_by_keys(df, [key], groups).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    groups: int = 0,
) -> DataFrame:
    """Cogroup by ``keys`` and call ``func`` on each pair of groups. Either side may be empty."""
    arrow_schema = _prepare_arrow_schema(left_df.sparkSession, schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(func(left, right), arrow_schema), arrow_schema
        )

    cogrouped = _group_by_keys(left_df, keys, groups).cogroup(
        _group_by_keys(right_df, keys, groups)
    )
    return cogrouped.applyInArrow(process_cogroup, schema)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices that each total less than ``target_size`` without their last item."""
    total = int(sizes.sum())
    slice_size = total // (total // target_size + 1) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with roughly ``target_bytes`` of ``text``, never splitting a single text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix, one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
