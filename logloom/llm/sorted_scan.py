"""Find word pairs at edit distance 1 in a sorted list, using banded dynamic programming.

Each query word scans the candidates after it, filling one edit-distance matrix row per candidate
character. Only the three cells around the diagonal can stay within one edit. A candidate reuses the
previous word's rows for their longest common prefix (LCP), and once a row exceeds one edit, all
words with that prefix are skipped. All scans advance together as vectorized array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.tasks import sizes_to_offsets

_DISTANCE_CAP = 2
# Each word is padded with two sentinels to fit the rows of a candidate one character longer.
_GAP, _NO_LETTER = 2, -1
# Sentinel LCP length for words in different ranges.
_RANGE_START = -1
# Diagonal offsets of a row's cells: query prefix length minus candidate prefix length.
_BAND_OFFSETS = np.array([[-1], [0], [1]])


class SortedWordList:
    """Ranges of distinct, sorted words, with the LCP length of each word and its predecessor."""

    def __init__(self, words: pa.Array, is_range_start: np.ndarray):
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = sizes_to_offsets(self._lengths + _GAP)[:-1]
        code_points = np.frombuffer(
            "".join(words.to_numpy(False)).encode("utf-32-le"), np.int32
        )
        self._letters = np.insert(
            code_points, np.cumsum(self._lengths).repeat(_GAP), _NO_LETTER
        )
        lcp_lengths = np.where(is_range_start, _RANGE_START, self._adjacent_prefixes())
        self._shared = np.append(lcp_lengths, _RANGE_START)
        self._next_shorter = self._next_shorter_prefixes()

    def _adjacent_prefixes(self) -> np.ndarray:
        strides = np.diff(self._starts, prepend=0).repeat(self._lengths + _GAP)
        prev_chars = self._letters[np.arange(len(strides)) - strides]
        mismatches = np.flatnonzero(
            (self._letters != prev_chars) | (self._letters == _NO_LETTER)
        )
        return mismatches[np.searchsorted(mismatches, self._starts)] - self._starts

    def _next_shorter_prefixes(self) -> np.ndarray:
        """For each word, return the index of the next word with a smaller LCP length."""
        next_indices = np.arange(1, len(self._shared) + 1)
        pending = np.flatnonzero(self._shared != _RANGE_START)
        while len(
            pending := pending[
                self._shared[next_indices[pending]] >= self._shared[pending]
            ]
        ):
            next_indices[pending] = next_indices[next_indices[pending]]
        return next_indices

    def _skip(self, words: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """For each word, find the next one that does not share its first ``depths`` characters."""
        ends, pending = words + 1, np.arange(len(words))
        while len(pending := pending[self._shared[ends[pending]] >= depths[pending]]):
            ends[pending] = self._next_shorter[ends[pending]]
        return ends

    def _next_rows(
        self, rows: np.ndarray, query_positions: np.ndarray, next_chars: np.ndarray
    ) -> np.ndarray:
        """Advance each edit-distance band by one candidate character."""
        substitution_costs = rows + (
            self._letters[query_positions + _BAND_OFFSETS] != next_chars
        )
        left = np.minimum(substitution_costs[0], rows[1] + 1)
        middle = np.minimum(substitution_costs[1], np.minimum(left, rows[2]) + 1)
        return np.stack([left, middle, np.minimum(substitution_costs[2], middle + 1)])

    def near_pairs(self) -> np.ndarray:
        """Return an (earlier, later) index column for each same-range pair at edit distance 1."""
        # Each scan starts at its own query word, whose rows are known without computing them.
        row_cache = np.tile(np.abs(_BAND_OFFSETS).astype(np.int8), len(self._letters))
        queries = np.flatnonzero(self._shared[1:] != _RANGE_START)
        candidates = queries + 1
        depths = self._shared[candidates]
        pairs = [np.empty((2, 0), np.int64)]
        while len(queries):
            query_positions = self._starts[queries] + depths
            next_chars = self._letters[self._starts[candidates] + depths]
            rows = self._next_rows(
                row_cache[:, query_positions], query_positions, next_chars
            )
            depths += 1
            remaining = self._lengths[queries] - depths
            rows[remaining < _BAND_OFFSETS] = _DISTANCE_CAP
            is_close = rows.min(axis=0) < _DISTANCE_CAP
            row_cache[:, query_positions[is_close] + 1] = rows[:, is_close]

            finished = np.flatnonzero(is_close & (depths == self._lengths[candidates]))
            matches = finished[
                ((rows[:, finished] == 1) & (remaining[finished] == _BAND_OFFSETS)).any(
                    axis=0
                )
            ]
            pairs.append(np.stack([queries[matches], candidates[matches]]))
            pruned = np.flatnonzero(~is_close)
            candidates[finished] += 1
            candidates[pruned] = self._skip(candidates[pruned], depths[pruned])
            advanced = np.append(finished, pruned)
            depths[advanced] = self._shared[candidates[advanced]]
            is_active = depths != _RANGE_START
            queries = queries[is_active]
            candidates = candidates[is_active]
            depths = depths[is_active]
        return np.hstack(pairs)
