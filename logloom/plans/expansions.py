"""Plans that generate part combinations per order and expand keypad codes into words."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.combinations import combinations
from logloom.operators.keypad import (
    PHONE_KEYPAD,
    expand_codes,
    match_words,
    suggest_words,
)
from logloom.operators.word_counts import count_words
from logloom.sources.dictionary_store import read_dictionaries
from logloom.sources.tables import read_table

ENGLISH_DICTIONARIES = ("Englishwords", "Englishwords_lower")


def order_part_combinations(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return all combinations of ``size`` parts within each order."""
    part_columns = [f"part_{position}" for position in range(1, size + 1)]
    return combinations(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey", part_columns
    )


def keypad_expand(
    spark: SparkSession, data_dir: str, keypad: Mapping[str, str] = PHONE_KEYPAD
) -> DataFrame:
    """Expand each keypad code into all of its letter combinations."""
    return expand_codes(read_table(spark, data_dir, "keypad_codes"), "digits", keypad)


def keypad_dictionary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the English dictionary words that match each keypad code."""
    words = read_dictionaries(spark, data_dir).words
    english_words = words.filter(F.col("dict_name").isin(*ENGLISH_DICTIONARIES))
    matched = match_words(
        read_table(spark, data_dir, "keypad_codes"), "digits", english_words
    )
    return matched.select("code_id", "match_count", "words")


def learned_keypad_words(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Suggest the top ``limit`` words for each keypad code, ranked by corpus frequency."""
    word_counts = count_words(
        read_table(spark, data_dir, "text_lines", spread=True), "line"
    )
    codes = read_table(spark, data_dir, "keypad_codes")
    return suggest_words(codes, "digits", word_counts, limit).drop("digits")
