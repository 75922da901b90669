"""Count word co-occurrences using stripes: each row holds a word and all later words in one set.

Spark shuffles and sorts one row per word of a set rather than one per pair. Pairs are materialized
only in the task that aggregates them. See Lin and Dyer, "Data-intensive text processing with
MapReduce", 2010.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import ceil_divide
from logloom.operators.joins import row_salt
from logloom.session import get_task_count
from logloom.shipping import ship_library

_BATCH_BYTES = 4 << 20
_MAX_STRIPES_PER_TASK = 2_000_000
_MIN_STRIPES_PER_SALT = 4096
_SUM_SCHEMA = "word string, partners string, copies bigint, least bigint"


def build_stripes(sets_df: DataFrame, prefix_length: int) -> DataFrame:
    """Return ``word, partners, copies`` for up to the first ``prefix_length`` words of each row.

    ``words`` must be sorted, and no word may contain a space.
    """
    size = F.size("words")
    prefix = F.slice("words", 1, F.least(F.lit(prefix_length), size - 1))
    exploded_df = sets_df.filter(size > 1).select(
        "*", F.posexplode(prefix).alias("place", "word")
    )
    partners = F.concat_ws(" ", F.slice("words", F.col("place") + 2, size))
    return exploded_df.select("word", partners.alias("partners"), "copies")


def _aggregate_stripes(
    stripes: pa.RecordBatch, *, is_last: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Sum stripes into pair counts, returned as ``(completed, carryover)`` batches.

    Completed pairs must meet their ``least`` threshold. Unless ``is_last`` is set, the last word
    may continue in the next batch, so all its pairs are carried over.
    """
    partner_lists = pc.split_pattern(stripes["partners"], " ")
    parent_rows = partner_lists.value_parent_indices().to_numpy()
    partners = partner_lists.flatten().dictionary_encode()
    run_ends = pc.run_end_encode(
        stripes["word"], run_end_type=pa.int64()
    ).run_ends.to_numpy()
    last_rows = (run_ends - 1).repeat(np.diff(run_ends, prepend=0))
    keys = (
        last_rows[parent_rows] * len(partners.dictionary) + partners.indices.to_numpy()
    )
    pairs = pa.table({"key": keys, "copies": stripes["copies"].take(parent_rows)})
    sums = pairs.group_by("key", use_threads=False).aggregate([("copies", "sum")])
    rows, partner_ids = np.divmod(sums["key"].to_numpy(), len(partners.dictionary))
    counts = sums["copies_sum"].to_numpy()
    min_counts = stripes["least"].to_numpy()[rows]
    is_carryover = (rows == len(stripes) - 1) & (not is_last)

    def decode_pairs(mask: np.ndarray) -> pa.RecordBatch:
        words = stripes["word"].take(rows[mask]), partners.dictionary.take(
            partner_ids[mask]
        )
        return pa.record_batch(
            [*words, counts[mask], min_counts[mask]], schema=stripes.schema
        )

    return decode_pairs(~is_carryover & (counts >= min_counts)), decode_pairs(
        is_carryover
    )


def _sum_sorted_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate stripes sorted by word, buffering only a few batches and one word's partners."""
    buffer, remaining_bytes = [], _BATCH_BYTES
    for batch in filter(len, batches):
        buffer.append(batch)
        remaining_bytes -= batch.nbytes
        if remaining_bytes <= 0:
            completed, carryover = _aggregate_stripes(
                pa.concat_batches(buffer), is_last=False
            )
            yield completed
            buffer = [carryover]
            remaining_bytes = max(_BATCH_BYTES, carryover.nbytes)
    if buffer:
        yield _aggregate_stripes(pa.concat_batches(buffer), is_last=True)[0]


def count_pairs(
    stripes: DataFrame, word_counts: DataFrame, min_count: int
) -> DataFrame:
    """Return ``word, partner, copies`` for each pair that occurs at least ``min_count`` times.

    ``word_counts`` has the ``count`` of each frequent ``word``. A hot word that would fill over
    half a task is salted across several tasks, and its partial sums are merged before filtering.
    """
    spark = stripes.sparkSession
    total_count = word_counts.agg(F.sum("count")).first()[0] or 0
    num_tasks = max(get_task_count(spark), total_count // _MAX_STRIPES_PER_TASK)
    stripes_per_salt = max(total_count // (2 * num_tasks), _MIN_STRIPES_PER_SALT)
    num_salts = ceil_divide(F.col("count"), stripes_per_salt).alias("salts")
    hot_words = word_counts.filter(F.col("count") > stripes_per_salt).select(
        "word", num_salts
    )
    local_min_count = F.when(F.isnull("salts"), min_count).otherwise(1).cast("bigint")
    partitioned_df = (
        stripes.join(F.broadcast(hot_words), "word", "left")
        .withColumn("salt", F.pmod(row_salt(stripes), F.col("salts")))
        .repartition(num_tasks, "word", "salt")
        .sortWithinPartitions("word")
        .select("word", "partners", "copies", local_min_count.alias("least"))
    )
    ship_library(spark)
    return (
        partitioned_df.mapInArrow(_sum_sorted_stripes, _SUM_SCHEMA)
        .groupBy("word", F.col("partners").alias("partner"))
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") >= min_count)
    )
