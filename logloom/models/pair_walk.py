"""Generate batches of words from a character bigram table. Runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from numpy.typing import ArrayLike

BOUNDARY = -1

_WEIGHT_PER_SYMBOL = 1 << 30
_BIAS_HALVING_SLACK = 16


def _random_bits(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return 63 bits of the ``step``-th SplitMix64 output for each seed."""
    bits = seeds.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (step + 1) % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 1).astype(np.int64)


class BigramWalk:
    """Generates words as walks from and to ``BOUNDARY`` over ``(first, second, count)`` bigrams."""

    def __init__(self, bigrams: ArrayLike, max_length: int):
        table = np.unique(bigrams, axis=0).T
        self._code_points, symbols = np.unique(table[:2], return_inverse=True)
        self._first, self._second = symbols.reshape(2, -1)
        self._counts = table[2]
        self._max_length = max_length

    def sample(
        self, seeds: np.ndarray, length_counts: Mapping[int, int], slack: int
    ) -> list[str]:
        """Sample one word per seed: a length by frequency, then a weighted walk of that length.

        ``slack`` lets the length shift by up to that many feasible lengths and flattens the bigram
        distribution. In the limit, every possible word has a nonzero probability.
        """
        bigram_weights = self._shares(self._counts) ** (
            1 / (1 + (slack / _BIAS_HALVING_SLACK) ** 2)
        )
        suffix_weights, length_weights = self._endings(
            bigram_weights, lambda weights: weights / (weights.max() or 1)
        )
        observed_lengths, counts = np.array(sorted(length_counts.items())).T
        sampled_idx = np.searchsorted(
            counts.cumsum(), _random_bits(seeds, 0) % counts.sum(), "right"
        )
        feasible_lengths = np.flatnonzero(length_weights)
        base_idx = np.searchsorted(feasible_lengths, observed_lengths)[sampled_idx]
        start = np.maximum(base_idx - slack, 0)
        stop = np.minimum(base_idx + slack + 1, len(feasible_lengths))
        lengths = feasible_lengths[
            start + _random_bits(seeds, self._max_length + 1) % (stop - start)
        ]

        def step(
            symbols: np.ndarray, active_idx: np.ndarray, remaining: int
        ) -> np.ndarray:
            probabilities = self._shares(
                bigram_weights * suffix_weights[remaining][self._second]
            )
            scaled_weights = np.ceil(probabilities * _WEIGHT_PER_SYMBOL)
            return self._follow(
                symbols, scaled_weights, _random_bits(seeds[active_idx], remaining)
            )[0]

        return self._spell(lengths, step)

    def unrank(self, ranks: np.ndarray, limit: int) -> list[str]:
        """Return the words at ``ranks`` among all walks, ordered shortest first.

        Ranks must be below ``limit``. Ranks with no corresponding word are skipped.
        """
        suffix_counts, length_counts = self._endings(
            1, lambda counts: np.minimum(counts, limit)
        )
        ranks = ranks[ranks < length_counts.sum()]
        lengths = np.searchsorted(length_counts.cumsum(), ranks, "right")
        ranks = ranks - (length_counts.cumsum() - length_counts)[lengths].astype(
            np.int64
        )

        def step(
            symbols: np.ndarray, active_idx: np.ndarray, remaining: int
        ) -> np.ndarray:
            next_symbols, ranks[active_idx] = self._follow(
                symbols, suffix_counts[remaining][self._second], ranks[active_idx]
            )
            return next_symbols

        return self._spell(lengths, step)

    def _per_symbol(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._first, weights, len(self._code_points))

    def _shares(self, weights: np.ndarray) -> np.ndarray:
        totals = self._per_symbol(weights)[self._first]
        return weights / np.where(totals > 0, totals, 1)

    def _endings(
        self, weights: np.ndarray | int, bound_fn: Callable
    ) -> tuple[list, np.ndarray]:
        """Compute each symbol's weight of ending in k steps, and the weight of each word length."""
        suffix_weights = [(self._code_points == BOUNDARY).astype(float)]
        length_weights = []
        for _ in range(self._max_length + 1):
            symbol_weights = bound_fn(
                self._per_symbol(weights * suffix_weights[-1][self._second])
            )
            length_weights.append(symbol_weights[0])
            suffix_weights.append(
                np.where(self._code_points == BOUNDARY, 0, symbol_weights)
            )
        return suffix_weights, np.array(length_weights)

    def _follow(
        self, symbols: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the outgoing bigram whose cumulative weight interval contains each offset.

        Return the next symbols and the remaining offsets within the selected intervals.
        """
        totals = self._per_symbol(weights).astype(np.int64)
        weights = weights.astype(np.int64)
        global_offsets = (totals.cumsum() - totals)[symbols] + offsets % totals[symbols]
        bigram_idx = np.searchsorted(weights.cumsum(), global_offsets, "right")
        return (
            self._second[bigram_idx],
            global_offsets - (weights.cumsum() - weights)[bigram_idx],
        )

    def _spell(self, lengths: np.ndarray, step: Callable) -> list[str]:
        ends = lengths.cumsum()
        code_points = np.empty(lengths.sum(), "<u4")
        symbols = np.zeros(len(lengths), np.int64)
        for remaining in range(lengths.max(initial=0), 0, -1):
            active_idx = np.flatnonzero(lengths >= remaining)
            symbols[active_idx] = step(symbols[active_idx], active_idx, remaining)
            code_points[ends[active_idx] - remaining] = self._code_points[
                symbols[active_idx]
            ]
        text = code_points.tobytes().decode("utf-32-le")
        return [text[end - length : end] for end, length in zip(ends, lengths)]
