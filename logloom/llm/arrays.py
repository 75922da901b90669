"""Compression, grouping and hashing utilities for NumPy record arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

# Parquet settings for tables whose rows are megabytes of compressed arrays.
BLOCK_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# Fibonacci hashing multiplier (2**64 / golden ratio): odd, with well-distributed multiples.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def compress_array(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, since bytes at the same record offset are similar."""
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return _compressor.compress(np.ascontiguousarray(byte_planes).ravel())


def decompress_array(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(_decompressor.decompress(compressed), np.uint8)
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().ravel().view(dtype)
    )


def decompress_column(column: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Decompress and concatenate all arrays in a column."""
    parts = (
        decompress_array(compressed.as_py(), dtype).view(np.uint8)
        for compressed in column
    )
    return np.concatenate([np.empty(0, np.uint8), *parts]).view(dtype)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value and its indices, in ascending order. Values must be non-negative."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return zip(sorted_values[starts].tolist(), np.split(order, starts[1:]))


def distinct_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct record and the inverse index of every record."""
    buffer = pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))
    values = pa.Array.from_buffers(
        pa.binary(records.itemsize), len(records), [None, buffer]
    )
    # Arrow assigns dictionary codes in order of first occurrence.
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)), codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective bit mixer."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    return mixed


def hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes evenly into buckets, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int64
    )
