"""Longest common extension (LCE) queries on a run-length grammar built by recompression.

Block compression replaces each maximal run of one symbol with a new symbol. Pair compression
partitions the symbols into left and right sets and replaces each left-right pair. Equal substrings
are thus parsed identically except at their ends, so comparing them takes two steps per level.
See Jeż, "Recompression", 2016, and I, "Longest common extensions with recompression", 2017.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import mix64


class _Level(NamedTuple):
    """One grammar level: its symbols and the bounds of the ranges that form next-level symbols."""

    symbols: np.ndarray
    bounds: np.ndarray
    has_blocks: bool

    def agree(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[0]] == self.symbols[positions[1]]

    def mirrored(self) -> _Level:
        return _Level(
            self.symbols[::-1], len(self.symbols) - self.bounds[::-1], self.has_blocks
        )

    def rewritten(self, next_symbol_id: int) -> np.ndarray:
        """Return the next level's symbols, assigning a new ID to each distinct block or pair."""
        parents = self.symbols[self.bounds[:-1]]
        widths = np.diff(self.bounds)
        merged = np.flatnonzero(widths > 1)
        second = (
            widths[merged] if self.has_blocks else self.symbols[self.bounds[merged] + 1]
        )
        rules = pa.array(parents[merged].astype(np.int64) << 32 | second)
        parents[merged] = next_symbol_id + rules.dictionary_encode().indices.to_numpy()
        return parents


def _merge_mask(symbols: np.ndarray, step: int) -> np.ndarray:
    """Return a mask of the symbols that continue a block (even steps) or end a pair (odd steps)."""
    if step % 2 == 0:
        return symbols[1:] == symbols[:-1]
    is_left = (
        mix64(symbols.astype(np.uint64) + np.uint64(step << 32)).view(np.int64) < 0
    )
    return is_left[:-1] & ~is_left[1:]


class RunLengthGrammar:
    """Grammar for a sequence of small integers whose first and last symbols are unique.

    Pair compression shortens the text by a quarter on average, so the total size of all levels is
    linear in its length. Hashing affects only the grammar's shape; rule IDs never collide.
    """

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._levels: list[_Level] = []
        symbols = text.astype(np.int32)
        for step in count():
            if len(symbols) <= 1:
                break
            bounds = np.flatnonzero(np.r_[True, ~_merge_mask(symbols, step), True])
            if len(bounds) <= len(symbols):
                self._levels.append(_Level(symbols, bounds, has_blocks=step % 2 == 0))
                symbols = self._levels[-1].rewritten(int(symbols.max()) + 1)

    def agreement_from(self, positions: np.ndarray) -> np.ndarray:
        """Return the match length starting at each pair (column) of distinct positions."""
        return _longest_common_extension(self._levels, positions)

    def agreement_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the match length ending just before each pair (column) of distinct positions."""
        return _longest_common_extension(
            [level.mirrored() for level in self._levels], self._size - positions
        )


def _longest_common_extension(levels: list[_Level], start: np.ndarray) -> np.ndarray:
    """Compute LCE lengths by ascending while symbols match, then descending to the first mismatch."""
    positions, stack = start, []
    for level in levels:
        if not positions.size:
            break
        parents = np.searchsorted(level.bounds, positions, "right") - 1
        is_unaligned_match = level.agree(positions) & (
            level.bounds[parents] != positions
        ).any(axis=0)
        positions = positions + is_unaligned_match * (
            level.bounds[parents + 1] - positions
        ).min(axis=0)
        should_ascend = level.agree(positions)
        stack.append((level, positions, should_ascend))
        positions = (parents + is_unaligned_match)[:, should_ascend]
    for level, level_positions, should_ascend in reversed(stack):
        children = level.bounds[positions]
        match_length = (
            (level.bounds[positions + 1] - children).min(axis=0)
            if level.has_blocks
            else 1
        )
        level_positions[:, should_ascend] = (
            children + level.agree(children) * match_length
        )
        positions = level_positions
    return positions[0] - start[0]
