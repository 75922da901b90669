"""Directly addressable codes (DACs): integer compression with random access.

Each value is split into chunks, low bits first. Level 0 holds every value's first chunk, level 1
the second chunks of the values that need one, and so on. A continuation bitmap flags the values
with more chunks, and a value's rank (the number of set bits before it) is its index in the next
level; a rank directory provides that rank without a scan. See Brisaboa, Ladra and Navarro, "DACs:
Bringing direct access to variable-length codes", 2013.

Binary layout (little-endian, least significant bit first)::

    u64 levels, and for each level u64 width, u64 count
    for each level:  count chunks of width bits, padded to a multiple of eight chunks
    for all but the last, after its chunks:
                     count continuation bits, padded to whole blocks of 512
                     for each block, as u64, the number of set bits before it
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_U64 = np.dtype("<u8")


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    bits_per_flag = 1 + 8 * _U64.itemsize / _BLOCK_BITS

    @cache
    def minimize_cost(bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts[bit] * (max_bits - bit), (max_bits - bit,))]
        for width in range(1, max_bits - bit):
            cost, widths = minimize_cost(bit + width)
            candidates.append(
                (counts[bit] * (width + bits_per_flag) + cost, (width, *widths))
            )
        return min(candidates)

    return minimize_cost(0)[1]


def _iter_chunk_offsets(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (lane, byte, bit offset) for each overlap of eight chunks with ``width`` bytes."""
    for lane in range(8):
        for byte in range(lane * width // 8, ((lane + 1) * width + 7) // 8):
            yield lane, byte, 8 * byte - lane * width


def _shift_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits if bits >= 0 else values >> -bits


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T.copy()
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, byte, offset in _iter_chunk_offsets(width):
        packed[byte] |= _shift_left(lanes[lane], -offset).astype(np.uint8)
    return packed.T.copy().tobytes()


def _unpack_chunks(data: bytes, width: int) -> np.ndarray:
    packed = (
        np.frombuffer(data, np.uint8).reshape(-1, width).T.astype(np.uint32, order="C")
    )
    lanes = np.zeros((8, packed.shape[1]), np.uint32)
    for lane, byte, offset in _iter_chunk_offsets(width):
        lanes[lane] |= _shift_left(packed[byte], offset)
    return lanes.T.ravel() & np.uint32((1 << width) - 1)


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> Iterator[bytes]:
    """Yield the DAC encoding of uint32 values in parts, by default with optimal chunk widths."""
    values = np.asarray(values, np.uint32)
    widths = widths or optimal_chunk_widths(values)
    if min(widths) < 1 or sum(widths) > 32 or int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold these values")
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack_chunks(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % _BLOCK_BYTES))
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            parts += [
                bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype(_U64).tobytes(),
            ]
            values = values.compress(has_next_chunk) >> width
    yield np.array(header, _U64).tobytes()
    yield from parts


class _Level(NamedTuple):
    width: int
    chunks_at: int
    marks_at: int
    directory_at: int


class CodeReader:
    """Random-access reader for a DAC starting at ``offset``, using ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        (num_levels,) = self._numbers(offset, 1)
        header = self._numbers(offset + 8, 2 * num_levels)
        self._size = header[1]
        self._levels = []
        pos = offset + 8 + 16 * num_levels
        for width, count in zip(header[::2], header[1::2]):
            num_blocks = -(-count // _BLOCK_BITS)
            bitmap_pos = pos + -(-count // 8) * width
            self._levels.append(
                _Level(width, pos, bitmap_pos, bitmap_pos + num_blocks * _BLOCK_BYTES)
            )
            pos = self._levels[-1].directory_at + 8 * num_blocks

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)`` using at most three small reads per level."""
        if not 0 <= start <= stop <= self._size:
            raise IndexError(f"{start} to {stop} is not within {self._size} values")
        return self._from_level(0, start, stop - start)

    def _from_level(self, level_no: int, start: int, count: int) -> np.ndarray:
        if count == 0:
            return np.empty(0, np.uint32)
        level = self._levels[level_no]
        group, offset = divmod(start, 8)
        size = -(-(offset + count) // 8) * level.width
        chunks = self._bytes(level.chunks_at + group * level.width, size)
        values = _unpack_chunks(chunks, level.width)[offset : offset + count]
        if level is self._levels[-1]:
            return values

        block, offset = divmod(start, _BLOCK_BITS)
        bitmap = self._bytes(
            level.marks_at + block * _BLOCK_BYTES, -(-(offset + count) // 8)
        )
        flags = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(
            bool
        )
        rank = self._numbers(level.directory_at + 8 * block, 1)[0] + int(
            flags[:offset].sum()
        )
        continued = np.flatnonzero(flags[offset : offset + count])
        values[continued] |= (
            self._from_level(level_no + 1, rank, len(continued)) << level.width
        )
        return values

    def _bytes(self, offset: int, size: int) -> bytes:
        data = self._read_at(size, offset)
        if len(data) < size:
            raise EOFError("The code is cut off")
        return data

    def _numbers(self, offset: int, count: int) -> list[int]:
        return np.frombuffer(self._bytes(offset, 8 * count), _U64).tolist()
