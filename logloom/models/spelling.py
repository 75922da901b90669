"""Generate synthetic words from a dictionary's character bigram statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import DEFAULT_SEED, row_seed
from logloom.models.pair_walk import BOUNDARY, BigramWalk
from logloom.operators.ordering import number_rows
from logloom.operators.shards import generate_row_numbers
from logloom.operators.word_pool import MAX_WORD_LENGTH
from logloom.scratch import checkpoint, materialize, new_scratch_path
from logloom.shipping import ship_library
from logloom.sources.task_files import read_parquet

_ATTEMPTS_PER_WORD = 3


def count_char_bigrams(words: DataFrame) -> DataFrame:
    """Count code point bigrams as ``first, second, count``, with ``BOUNDARY`` at both word ends."""
    boundary = F.array(F.lit(BOUNDARY))
    code_points = F.transform(F.split("word", ""), F.ascii)
    bigrams = F.arrays_zip(
        F.concat(boundary, code_points).alias("first"),
        F.concat(code_points, boundary).alias("second"),
    )
    return words.select(F.inline(bigrams)).groupBy("first", "second").count()


def _keep_first_attempts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.min("attempt").alias("attempt"))


class _WordGenerator:
    """Generates words from the source's bigram counts, which tasks read from shared storage."""

    def __init__(self, source: DataFrame):
        self._source = source
        self._pairs_path = new_scratch_path(source.sparkSession, "letter-pairs")
        count_char_bigrams(source).write.parquet(self._pairs_path)

    def new_words(
        self,
        attempt_ids: range,
        argument: Column,
        generate_fn: Callable[[BigramWalk, np.ndarray], list[str]],
    ) -> DataFrame:
        """Generate a word per attempt, deduplicate by first ``attempt``, and drop source words."""
        spark = self._source.sparkSession
        bigrams_path = self._pairs_path

        def generate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            walk = BigramWalk(
                np.column_stack(read_parquet(bigrams_path).columns), MAX_WORD_LENGTH
            )
            for batch in batches:
                words = pa.array(
                    generate_fn(walk, batch["argument"].to_numpy()), pa.string()
                )
                yield pa.record_batch(
                    {"word": words, "attempt": batch["attempt"][: len(words)]}
                )

        ship_library(spark)
        attempts = generate_row_numbers(spark, attempt_ids, "attempt").withColumn(
            "argument", argument
        )
        candidates = attempts.mapInArrow(
            generate_batches, "word string, attempt bigint"
        )
        return _keep_first_attempts(candidates).join(self._source, "word", "left_anti")


def generate_synthetic_words(words: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate as many new, distinct words as the ``word`` column has, using only its bigrams.

    Words are sampled from the source's length and bigram distributions. As those lengths are
    exhausted, each iteration relaxes the distributions further. If the bigrams allow no more new
    words than the target count, all of them are enumerated instead.
    """
    has_valid_length = F.length("word").between(1, MAX_WORD_LENGTH)
    source = checkpoint(words.select("word").filter(has_valid_length).distinct())
    length_counts = dict(source.groupBy(F.length("word")).count().collect())
    target_count = sum(length_counts.values())
    if not target_count:
        return source
    generator = _WordGenerator(source)

    def sample_words(iteration: int) -> DataFrame:
        start, stop = (
            _ATTEMPTS_PER_WORD * target_count * n * n
            for n in (iteration, iteration + 1)
        )
        slack = iteration * (iteration + 3) // 4
        sample_fn = partial(BigramWalk.sample, length_counts=length_counts, slack=slack)
        return generator.new_words(
            range(start, stop), row_seed(seed, "attempt"), sample_fn
        )

    generated = materialize(sample_words(0))
    if generated.count() < target_count:
        # The enumeration also yields the source words, so the limit must allow for them.
        rank_limit = 2 * target_count + 1
        unrank_fn = partial(BigramWalk.unrank, limit=rank_limit)
        enumerated = materialize(
            generator.new_words(range(rank_limit), F.col("attempt"), unrank_fn)
        )
        if enumerated.count() <= target_count:
            return enumerated.select("word")
    iterations = count(1)
    while generated.count() < target_count:
        generated = materialize(
            _keep_first_attempts(generated.union(sample_words(next(iterations))))
        )
    return (
        number_rows(generated, ["attempt"], "place")
        .filter(F.col("place") < target_count)
        .select("word")
    )
