"""Random access to words by position, backed by memory-mapped Arrow files.

A log line samples about a dozen words. Joins would cost two shuffles per word, plus a sort to
restore line order. Positional lookups avoid shuffles and preserve row order. Pages are written by
the executors and are never loaded on the driver or onto an executor's heap.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.scratch import new_scratch_path
from logloom.shipping import ship_library
from logloom.sources.task_files import memory_map_file, publish_file

_PAGE_BITS = 18


@lru_cache(maxsize=2)
def _get_page_loader(folder: str) -> Callable[[int], pa.Array]:
    """Return a function that loads pages by number. Each Python worker caches them across tasks."""
    return cache(
        lambda page: pa.ipc.open_file(memory_map_file(f"{folder}/{page}")).get_batch(0)[
            "word"
        ]
    )


def _read_words(folder: str, positions: pa.Array) -> pa.Array:
    """Return the word at each position, or null for null positions."""
    indices = positions.fill_null(-1).to_numpy()
    order = np.argsort(indices)
    sorted_indices = indices[order]
    load_page = _get_page_loader(folder)
    pages, starts = np.unique(sorted_indices >> _PAGE_BITS, return_index=True)
    words = [pa.nulls(positions.null_count, pa.string())]
    for page, word_indices in zip(pages.tolist(), np.split(sorted_indices, starts[1:])):
        if page >= 0:
            words.append(
                load_page(page)
                .take(word_indices - (page << _PAGE_BITS))
                .cast(pa.string())
            )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return pa.concat_arrays(words).take(inverse_order)


class WordPages:
    """Pages of ``word`` values in shared storage, keyed by a contiguous zero-based ``position``."""

    def __init__(self, words: DataFrame):
        self._folder = folder = new_scratch_path(words.sparkSession, "words")

        def write_page(table: pa.Table) -> pa.Table:
            page = table.sort_by("position").select(["word"]).combine_chunks()
            with (
                publish_file(folder, str(table["page"][0])) as stream,
                pa.ipc.new_file(stream, page.schema) as writer,
            ):
                writer.write_table(page)
            return table.select(["page"]).slice(0, 1)

        ship_library(words.sparkSession)
        paged_df = words.select(
            "position", "word", F.shiftright("position", _PAGE_BITS).alias("page")
        )
        written_df = paged_df.groupBy("page").applyInArrow(write_page, "page bigint")
        written_df.write.format("noop").mode("append").save()

    def word_at(self, position: Column) -> Column:
        """Return the word at a position, or null if the position is null."""
        folder = self._folder

        def read_word(positions: pa.Array) -> pa.Array:
            return _read_words(folder, positions)

        return F.arrow_udf(read_word, "string")(position.cast("bigint"))

    def words_at(self, positions: Column) -> Column:
        """Return the word at each position in an array, as in ``word_at``."""
        folder = self._folder

        def read_words(lists: pa.Array) -> pa.Array:
            offsets = lists.offsets.to_numpy()
            words = _read_words(folder, lists.flatten())
            return pa.ListArray.from_arrays(
                offsets - offsets[0], words, mask=lists.is_null()
            )

        return F.arrow_udf(read_words, "array<string>")(positions.cast("array<bigint>"))
