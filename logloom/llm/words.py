"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from logloom.llm.tasks import concat_text_bytes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning a binary array of words and per-text offsets into it."""
    data, text_offsets = concat_text_bytes(texts)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def get_positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
