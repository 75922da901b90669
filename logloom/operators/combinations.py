"""Generate fixed-size subsets of each group's items, such as parts bought together.

Output size is polynomial in group size, so one skewed group can dominate the work. Only groups
known to be small are expanded within a row; the others are split into blocks so that subset
generation is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.evaluation import prevent_inlining
from logloom.functions.numbers import ceil_divide
from logloom.functions.text import whitespace_tokens
from logloom.operators.joins import LookupTable
from logloom.operators.stripes import count_pairs, build_stripes
from logloom.scratch import checkpoint
from logloom.session import get_task_count

BLOCK_ITEMS = 64


def _explode_subsets(
    df: DataFrame, items: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Explode a short sorted array into one row per subset, with its items in ``output_cols``."""
    subsets = df.withColumn("_rest", items)
    for name in output_cols:
        remaining = F.slice("_rest", F.col("_place") + 2, F.size("_rest"))
        exploded = subsets.select("*", F.posexplode("_rest").alias("_place", name))
        subsets = exploded.withColumn("_rest", remaining).drop("_place")
    return subsets.drop("_rest")


def _build_subsets_by_block(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Build the subsets of arbitrarily large groups from their distinct ``members``.

    Items are hashed into blocks and ordered by block first. A partial subset is extended by
    joining it to its last item's block and to each later one, so every joined row is a
    small unit of work that can run in any task.
    """
    members = checkpoint(members)
    block_counts = members.groupBy(*group_cols).agg(
        ceil_divide(F.count("*"), BLOCK_ITEMS).alias("_blocks")
    )
    bucketed = checkpoint(
        LookupTable(block_counts, group_cols, null_safe=True)
        .attach(members)
        .withColumn("_block", F.pmod(F.xxhash64(item_col), F.col("_blocks")))
    )
    block_items = bucketed.groupBy(*group_cols, "_block").agg(
        F.collect_list(item_col).alias("_items")
    )
    blocks = LookupTable(block_items, [*group_cols, "_block"], null_safe=True)

    subsets = bucketed.withColumnRenamed(item_col, output_cols[0])
    for prev_name, name in zip(output_cols, output_cols[1:]):
        probe_rows = (
            subsets.withColumnRenamed("_block", "_last_block")
            .withColumn(
                "_block", F.explode(F.sequence("_last_block", F.col("_blocks") - 1))
            )
            .repartition(get_task_count(members.sparkSession))
        )
        is_after_prev = (F.col("_block") > F.col("_last_block")) | (
            F.col(name) > F.col(prev_name)
        )
        extended = blocks.attach(probe_rows, "inner").withColumn(
            name, F.explode("_items")
        )
        subsets = extended.filter(is_after_prev).drop("_last_block", "_items")
    sorted_items = F.sort_array(F.array(*output_cols))
    return subsets.select(
        *group_cols,
        *(sorted_items[i].alias(name) for i, name in enumerate(output_cols)),
    )


def combinations(
    df: DataFrame, group_col: str, item_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and subset of its distinct non-null items.

    Each subset has one item per column in ``output_cols``, in ascending order.
    """
    if not output_cols:
        raise ValueError("A combination needs at least one item")
    members = df.select(group_col, item_col).filter(F.isnotnull(item_col))
    skewed_keys = (
        members.groupBy(group_col)
        .count()
        .filter(F.col("count") > BLOCK_ITEMS)
        .select(group_col)
    )
    large_groups = LookupTable(checkpoint(skewed_keys), [group_col], null_safe=True)

    small_group_rows = (
        large_groups.attach(members, "left_anti") if large_groups.row_count else members
    )
    baskets = small_group_rows.groupBy(group_col).agg(
        F.collect_set(item_col).alias("_items")
    )
    subsets = _explode_subsets(baskets, F.sort_array("_items"), output_cols).drop(
        "_items"
    )
    if not large_groups.row_count:
        return subsets
    large_group_rows = large_groups.attach(members, "left_semi").distinct()
    return subsets.unionByName(
        _build_subsets_by_block(large_group_rows, [group_col], item_col, output_cols)
    )


def count_word_pairs(df: DataFrame, text_col: str, min_count: int) -> DataFrame:
    """Return ``word_a, word_b, line_count`` for words co-occurring in at least ``min_count`` rows.

    Before pairing, long texts are deduplicated with a copy count and pruned of words too rare to
    reach the threshold. Their stripes are then built per block, distributed across the cluster.
    None of these optimizations affects the counts.
    """
    word_set = F.sort_array(F.array_distinct(whitespace_tokens(F.col(text_col))))
    word_sets = df.select(text_col, prevent_inlining(word_set).alias("words"))
    # Byte length bounds the word count, so checking it first avoids tokenizing most short texts.
    is_long = (F.octet_length(text_col) > 2 * BLOCK_ITEMS) & (
        F.size("words") > BLOCK_ITEMS
    )
    short_sets = word_sets.filter(~is_long).select(
        "words", F.lit(1).cast("bigint").alias("copies")
    )

    frequent_words = checkpoint(
        word_sets.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= min_count)
    )
    long_sets = (
        word_sets.filter(is_long).groupBy("words").agg(F.count("*").alias("copies"))
    )
    long_set_words = checkpoint(
        long_sets.withColumn("set_id", F.monotonically_increasing_id())
    ).select("set_id", "copies", F.explode("words").alias("word"))
    block_start = F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(BLOCK_ITEMS)))
    long_suffixes = (
        LookupTable(frequent_words.select("word"), ["word"])
        .attach(long_set_words, "left_semi")
        .groupBy("set_id", "copies")
        .agg(F.sort_array(F.collect_list("word")).alias("words"))
        .withColumn("start", block_start)
        .select(
            F.slice("words", F.col("start"), F.size("words")).alias("words"), "copies"
        )
        .repartition(get_task_count(df.sparkSession), "words")
    )
    stripes = build_stripes(short_sets, BLOCK_ITEMS).union(
        build_stripes(long_suffixes, BLOCK_ITEMS)
    )
    return count_pairs(stripes, frequent_words, min_count).toDF(
        "word_a", "word_b", "line_count"
    )
