"""Distributed suffix array construction over many strings, using the DC3 (skew) algorithm.

The triples at positions 1 and 2 modulo 3 are sorted and replaced by their ranks. Recursing on
these reduced strings orders the sampled two thirds of the suffixes, and the remaining third is
merged in. Every sort and merge runs as a cluster-wide sample sort.
See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006, and Kulla
and Sanders, "Scalable parallel suffix array construction", 2007.
"""

from __future__ import annotations

import numpy as np

from logloom.llm.arrays import decompress_array
from logloom.llm.exchange import Blocks
from logloom.llm.sample_sort import (
    RankCounter,
    RecordOrder,
    SampleSort,
    counter_of_smaller_keys,
    encode_sort_keys,
)

# Suffix record for the merge step: the position modulo 3, the first two symbols, and the ranks of
# the suffixes at offsets 0, 1 and 2. Values that are never compared are set to 0.
_SUFFIX_DTYPE = np.dtype([("residue", "i1"), ("symbols", "i8", 2), ("ranks", "i8", 3)])

# Difference cover table of (left residues, right residues, steps), where steps is the number of
# symbols to advance until both suffixes reach a sampled position.
_STEPS_TO_SAMPLE = (
    ((1, 2), (1, 2), 0),
    ((0,), (0, 1), 1),
    ((1,), (0,), 1),
    ((0,), (2,), 2),
    ((2,), (0,), 2),
)


def _get_sample_positions(length: int) -> np.ndarray:
    """Return positions 1, 4, 7, ... then 2, 5, 8, ...; each run's last triple includes padding."""
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length + 1, 3)])


def _build_triple_keys(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    padded = np.pad(symbols, (0, 3))
    return encode_sort_keys(
        padded[positions], padded[positions + 1], padded[positions + 2]
    )


def _build_all_triple_keys(_block: int, compressed_symbols: bytes) -> np.ndarray:
    symbols = decompress_array(compressed_symbols, np.int64)
    return _build_triple_keys(symbols, np.arange(len(symbols)))


def _build_sample_triple_keys(_block: int, compressed_symbols: bytes) -> np.ndarray:
    symbols = decompress_array(compressed_symbols, np.int64)
    return _build_triple_keys(symbols, _get_sample_positions(len(symbols)))


def _build_suffix_records(
    _block: int, compressed_symbols: bytes, sample_ranks: bytes
) -> np.ndarray:
    symbols = decompress_array(compressed_symbols, np.int64)
    length = len(symbols)
    ranks = np.zeros(length + 3, np.int64)
    ranks[_get_sample_positions(length)] = decompress_array(sample_ranks, np.int64)
    ranks[length:] = 0
    suffixes = np.zeros(length, _SUFFIX_DTYPE)
    suffixes["residue"] = residues = np.arange(length) % 3
    suffixes["symbols"][:, 0] = symbols
    suffixes["symbols"][:-1, 1] = symbols[1:] * (residues[:-1] != 1)
    for step in range(3):
        suffixes["ranks"][:, step] = ranks[step : length + step]
    return suffixes


def _build_merge_keys(
    suffixes: np.ndarray, residues: tuple[int, ...], steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices for ``residues`` and their keys: ``steps`` symbols plus the next rank."""
    indices = np.flatnonzero(np.isin(suffixes["residue"], residues))
    leading_symbols = (suffixes["symbols"][indices, step] for step in range(steps))
    return indices, encode_sort_keys(
        *leading_symbols, suffixes["ranks"][indices, steps]
    )


def _make_suffix_rank_counter(reference: np.ndarray) -> RankCounter:
    """Build a counter that ranks suffixes against ``reference`` by summing per-class ranks."""
    counters = [
        (
            residues,
            steps,
            counter_of_smaller_keys(
                _build_merge_keys(reference, other_residues, steps)[1]
            ),
        )
        for residues, other_residues, steps in _STEPS_TO_SAMPLE
    ]

    def count_smaller_suffixes(suffixes: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(suffixes), np.int64)
        for residues, steps, count_smaller in counters:
            indices, keys = _build_merge_keys(suffixes, residues, steps)
            counts[indices] += count_smaller(keys)
        return counts

    return count_smaller_suffixes


_TRIPLE_ORDER = RecordOrder.of_bytes(24)
_SUFFIX_ORDER = RecordOrder(_SUFFIX_DTYPE, _make_suffix_rank_counter)


def compute_suffix_ranks(strings: Blocks, depth: int, sorter: SampleSort) -> Blocks:
    """Compute the rank of the suffix starting at each position of each string.

    Each block of ``strings`` is one compressed array of positive 64-bit symbols. Ranks are not
    dense, but preserve suffix order across strings. Suffixes that share their first ``depth``
    symbols are ordered arbitrarily, which limits the recursion to log3(depth) levels. Pass the
    length of the longest string to get the full suffix array.
    """
    if depth <= 3:
        return sorter.rank(strings, _build_all_triple_keys, _TRIPLE_ORDER)
    sample = strings._replace(size=strings.size * 2 // 3)
    triple_ranks = sorter.rank(sample, _build_sample_triple_keys, _TRIPLE_ORDER)
    sample_ranks = compute_suffix_ranks(triple_ranks, -(-depth // 3), sorter)
    symbols_df = strings.rows.toDF("block", "symbols")
    ranked_sample = strings._replace(
        rows=symbols_df.join(sample_ranks.rows.hint("merge"), "block")
    )
    return sorter.rank(ranked_sample, _build_suffix_records, _SUFFIX_ORDER)
