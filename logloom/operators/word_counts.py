"""Word counts and other aggregations by key. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import widen_to_decimal
from logloom.functions.text import whitespace_tokens
from logloom.operators.sketches import SKETCH_BITS

Tokenizer = Callable[[Column], Column]


def sum_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute ``row_count`` and the exact ``total`` per key, without intermediate overflow."""
    total = F.sum(widen_to_decimal(F.col(value_col))).cast("bigint")
    return df.groupBy(key).agg(F.count("*").alias("row_count"), total.alias("total"))


def split_words(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer = whitespace_tokens,
    *,
    keep: Sequence[str] = (),
    lower_case: bool = False,
) -> DataFrame:
    """Tokenize ``text_col`` and return one row per ``word`` occurrence."""
    words = df.select(*keep, F.explode(tokenizer(F.col(text_col))).alias("word"))
    return words.withColumn("word", F.lower("word")) if lower_case else words


def count_words(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer = whitespace_tokens,
    *,
    by: Sequence[str] = (),
    lower_case: bool = False,
) -> DataFrame:
    """Return ``word, cnt`` for each distinct word, optionally grouped by the ``by`` columns."""
    words = split_words(df, text_col, tokenizer, keep=by, lower_case=lower_case)
    return words.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def get_top_words(counts: DataFrame, by: str, limit: int) -> DataFrame:
    """Return each group's top words with a 1-based ``word_rank`` and ``share`` of the group total.

    For limits up to 1,000, Spark applies the limit within each partition before the window
    shuffle, so no single task receives the full vocabulary of a large group.
    """
    rank_window = Window.partitionBy(by).orderBy(F.desc("cnt"), "word")
    top_words = counts.withColumn("word_rank", F.row_number().over(rank_window)).filter(
        F.col("word_rank") <= limit
    )
    totals = counts.groupBy(F.col(by).alias("_group")).agg(F.sum("cnt").alias("_total"))
    return top_words.join(totals, F.equal_null(by, "_group")).select(
        by, "word_rank", "word", "cnt", (F.col("cnt") / F.col("_total")).alias("share")
    )


def estimate_vocabulary_sizes(df: DataFrame, text_col: str, by: str) -> DataFrame:
    """Compute the exact ``word_count`` and a ``distinct_estimate`` per group and overall.

    The overall row has a null group key. It merges the groups' HyperLogLog sketches, so the text
    is scanned only once.
    """
    words = df.select(
        by, F.explode_outer(whitespace_tokens(F.col(text_col))).alias("word")
    )
    per_group = words.groupBy(by).agg(
        F.count("word").alias("word_count"),
        F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
    )
    overall = per_group.agg(
        F.zeroifnull(F.sum("word_count")).alias("word_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return per_group.unionByName(overall, allowMissingColumns=True).select(
        by, "word_count", F.hll_sketch_estimate("sketch").alias("distinct_estimate")
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Compute line and character statistics per file from ``file_name, line`` rows."""
    length = F.length("line").cast("bigint")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(length == 0).alias("empty_lines"),
        F.sum(length).alias("char_count"),
        F.max(length).alias("longest_line"),
    )


def count_line_copies(lines: DataFrame, *by: str) -> DataFrame:
    """Count the ``copies`` of each ``line``, optionally grouped by the ``by`` columns."""
    return lines.groupBy(*by, "line").agg(F.count("*").alias("copies"))
