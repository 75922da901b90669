"""Detect and collapse periodic runs (tandem repeats) of words, as produced by looping generators.

In a run of period ``q``, a long span of words matches the span ``q`` words later. It is therefore
enough to probe each period with a stride of that span's length, so the total number of probes is a
harmonic sum. A run-length grammar of the text extends each match exactly, in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.documents import document_id, document_text
from logloom.llm.recompression import RunLengthGrammar
from logloom.llm.tasks import sizes_to_offsets, slice_by_size, map_values
from logloom.llm.words import get_positions_in_groups, split_words

_BATCH_BYTES = 1 << 19
_PROBES_PER_BATCH = 1 << 20
_RUN_FIELDS = ["start", "length", "period"]
_ANALYSIS_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run holds its period at least twice, not {self.min_repeats} times"
            )

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def _iter_probes(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rule: RunRule
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of sampled position pairs that are one period apart with equal words."""
    period_counts = sizes // rule.min_repeats
    periods = get_positions_in_groups(period_counts) + 1
    strides = rule.least_length(periods) - periods
    probe_counts = (sizes.repeat(period_counts) - periods) // strides
    origins = starts.repeat(period_counts) + strides - 1
    for batch in slice_by_size(probe_counts, _PROBES_PER_BATCH):
        counts = probe_counts[batch]
        left = origins[batch].repeat(counts) + strides[batch].repeat(
            counts
        ) * get_positions_in_groups(counts)
        right = left + periods[batch].repeat(counts)
        matches = np.flatnonzero(text[left] == text[right])
        yield np.stack([left[matches], right[matches]])


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span, since multiples of a period match the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def _find_batch_runs(
    word_ids: np.ndarray, bounds: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return run starts, lengths and periods for concatenated texts, sorted by start and period."""
    sentinels = len(word_ids) + np.arange(len(bounds))
    text = np.insert(word_ids, bounds, sentinels)
    starts = bounds[:-1] + np.arange(1, len(bounds))
    grammar = RunLengthGrammar(text)
    run_batches = [np.empty((3, 0), np.int64)]
    for probes in _iter_probes(text, starts, np.diff(bounds), rule):
        left_extensions = grammar.agreement_before(probes)
        periods = probes[1] - probes[0]
        lengths = left_extensions + periods + grammar.agreement_from(probes)
        runs = np.stack([probes[0] - left_extensions, lengths, periods])
        run_batches.append(
            _deduplicate_runs(runs[:, lengths >= rule.least_length(periods)])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    runs[0] -= np.searchsorted(starts, runs[0], "right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _analyse_texts(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    words, bounds = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = _find_batch_runs(word_ids, bounds, rule)
    run_bounds = np.searchsorted(starts, bounds)
    relative_starts = starts - bounds[:-1].repeat(np.diff(run_bounds))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    drop_bounds = starts + periods, starts + lengths
    start_counts, end_counts = (
        np.bincount(pos, minlength=len(words) + 1) for pos in drop_bounds
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    filtered_words = pa.LargeListArray.from_arrays(
        sizes_to_offsets(keep_mask)[bounds], words.filter(keep_mask)
    )
    collapsed = pc.binary_join(filtered_words, pa.scalar(b" ", words.type)).cast(
        pa.binary()
    )
    runs_per_text = pa.ListArray.from_arrays(run_bounds, runs)
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def _analysis_column(rule: RunRule) -> Column:
    def analyse_batch(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
        return pa.concat_arrays(
            [_analyse_texts(texts[row_slice], rule) for row_slice in slices]
        )

    return map_values(document_text().cast("binary"), analyse_batch, _ANALYSIS_SCHEMA)


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id, runs, collapsed`` for each row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists the ``start``,
    ``length`` and smallest ``period``, in words, of every maximal run, sorted by start and then
    period. ``collapsed`` drops each run's words after its first period and joins the remaining
    words with single spaces. Null or blank text has no runs and collapses to an empty string.
    Each row is processed independently and in full, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    analysed_df = docs.select(document_id(), _analysis_column(rule).alias("found"))
    collapsed = F.col("found.collapsed").cast("string").alias("collapsed")
    return analysed_df.select("doc_id", "found.runs", collapsed)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse each ``text`` that contains a run, leaving all other rows and columns unchanged."""
    analysed_df = docs.select(
        F.struct("*").alias("row"), _analysis_column(rule).alias("found")
    )
    collapsed = F.when(
        F.size("found.runs") > 0, F.col("found.collapsed").cast("string")
    )
    row = F.col("row").withField("text", F.coalesce(collapsed, "row.text"))
    return analysed_df.select(row.alias("row")).select("row.*")


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are none."""

    def max_by_repeats(acc: Column, run: Column) -> Column:
        has_more_repeats = run["length"] * acc["period"] > acc["length"] * run["period"]
        return F.when(has_more_repeats, run).otherwise(acc)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
