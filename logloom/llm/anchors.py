"""Content-defined anchors: text positions that depend only on the bytes that follow them.

Identical passages have anchors at the same relative offsets, wherever they occur. An anchor is a
closed syncmer: a fingerprint of about half a window whose minimum 8-byte hash is at its start or
end. Anchors occur about once every quarter window, and every window contains the full fingerprint
of its first anchor. See Edgar, "Syncmers are more sensitive than minimizers", 2021.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from logloom.llm.arrays import mix64

MIN_WINDOW = 16

_GRAM_BYTES = 8
_BATCH_BYTES = 1 << 16


def fingerprint_bytes(window: int) -> int:
    """Return the number of bytes that determine whether a position is an anchor."""
    return (window + _GRAM_BYTES) // 2


def max_anchor_gap(window: int) -> int:
    """Return the maximum distance between consecutive anchors."""
    return fingerprint_bytes(window) - _GRAM_BYTES


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _gather_padded_rows(
    data: np.ndarray, starts: np.ndarray, width: int, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix with ``lengths`` bytes from each start offset, zero-padded to ``width``."""
    rows = sliding_window_view(data, width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


class AnchoredWindows(NamedTuple):
    """All windows contained in a single text, grouped by their first anchor.

    ``anchor`` is the index of that anchor, ``text`` the index of its text, and ``place`` its byte
    offset in the text. Its windows start between ``least_lead`` and ``most_lead`` bytes before it.
    """

    anchor: np.ndarray
    text: np.ndarray
    place: np.ndarray
    least_lead: np.ndarray
    most_lead: np.ndarray


class AnchoredTexts:
    """Concatenated texts, given as a byte buffer and boundary offsets, with their anchors."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        # Anchors extend into the padding so that phrases cover a full window from any real anchor.
        self._data = np.pad(data, (0, 3 * window))
        self._grams = np.ndarray(
            len(data) + 2 * window, "<u8", self._data, strides=(1,)
        )
        self._bounds = bounds
        self._window = window
        starts = range(0, len(self._grams) - max_anchor_gap(window), _BATCH_BYTES)
        self.anchors = np.concatenate([self._anchors_from(start) for start in starts])

    def _anchors_from(self, start: int) -> np.ndarray:
        gap = max_anchor_gap(self._window)
        grams = self._grams[start : start + _BATCH_BYTES + gap]
        hashes = (mix64(grams) >> np.uint64(32)).astype(np.uint32)
        min_hashes = _sliding_minimum(hashes, gap + 1)
        return start + np.flatnonzero(
            (hashes[:-gap] == min_hashes) | (hashes[gap:] == min_hashes)
        )

    @cached_property
    def windows(self) -> AnchoredWindows:
        anchors = self.anchors[self.anchors < self._bounds[-1]]
        text_ids = np.searchsorted(self._bounds, anchors, "right") - 1
        offsets = anchors - self._bounds[text_ids]
        min_lead = np.maximum(anchors + self._window - self._bounds[text_ids + 1], 0)
        max_lead = np.minimum(np.diff(anchors, prepend=-1) - 1, offsets)
        valid = np.flatnonzero(min_lead <= max_lead)
        return AnchoredWindows(
            valid, text_ids[valid], offsets[valid], min_lead[valid], max_lead[valid]
        )

    def covered_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each window group within its text."""
        groups = self.windows
        return (
            groups.place - groups.most_lead,
            groups.place - groups.least_lead + self._window,
        )

    def mark_hashes(self) -> np.ndarray:
        """Return a hash of the fingerprint shared by the windows in each group."""
        anchors = self.anchors[self.windows.anchor]
        gap = max_anchor_gap(self._window)
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in (*range(0, gap, _GRAM_BYTES), gap):
            hashes = mix64(hashes ^ self._grams[anchors + offset])
        return hashes

    def bytes_after(self) -> np.ndarray:
        """Return one window of bytes starting at each window group's anchor."""
        return sliding_window_view(self._data, self._window)[
            self.anchors[self.windows.anchor]
        ]

    def bytes_before(self) -> np.ndarray:
        """Return each window group's bytes before its anchor, in reverse order."""
        gap = max_anchor_gap(self._window)
        reversed_data = np.pad(self._data[::-1], (0, gap))
        starts = len(self._data) - self.anchors[self.windows.anchor]
        return _gather_padded_rows(reversed_data, starts, gap, self.windows.most_lead)

    def phrases(self) -> np.ndarray:
        """Return the bytes from each anchor except the last through the next anchor's fingerprint.

        Phrases are prefix-free, so phrase sequences sort in the same order as the text suffixes
        they encode.
        """
        lengths = np.diff(self.anchors) + fingerprint_bytes(self._window)
        rows = _gather_padded_rows(self._data, self.anchors[:-1], self._window, lengths)
        return rows.view(f"S{self._window}").ravel()
