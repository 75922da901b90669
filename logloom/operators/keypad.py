"""Expand and match keypad codes, where each symbol maps to several possible letters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import is_full_match
from logloom.operators.joins import LookupTable
from logloom.operators.word_counts import get_top_words
from logloom.scratch import checkpoint
from logloom.session import get_task_count

# Digit-to-letter mapping of a standard phone keypad.
PHONE_KEYPAD = {
    "2": "abc",
    "3": "def",
    "4": "ghi",
    "5": "jkl",
    "6": "mno",
    "7": "pqrs",
    "8": "tuv",
    "9": "wxyz",
}


def _enumerate_spellings(letter_sets: Column) -> Column:
    def extend_prefixes(prefixes: Column, letters: Column) -> Column:
        return F.flatten(
            F.transform(
                prefixes,
                lambda prefix: F.transform(
                    letters, lambda letter: F.concat(prefix, letter)
                ),
            )
        )

    return F.aggregate(letter_sets, F.array(F.lit("")), extend_prefixes)


def expand_codes(
    codes: DataFrame,
    code_col: str,
    keypad: Mapping[str, str] = PHONE_KEYPAD,
    max_spellings: int = 1_000_000,
) -> DataFrame:
    """Replace ``code_col`` with one row per ``spelling``, with ``outcome`` set to ``ok``.

    A code that is null or has an unknown symbol yields a single ``invalid`` row, and one that
    exceeds ``max_spellings`` yields a single ``too_many`` row. Prefixes are repartitioned across
    all tasks before the suffixes are expanded, so a long code does not cause skew.
    """
    if any(len(symbol) != 1 or not letters for symbol, letters in keypad.items()):
        raise ValueError("A keypad maps single symbols to one or more letters")
    letters_by_symbol = F.map_from_arrays(
        F.lit(list(keypad)),
        F.array(*(F.split(F.lit(letters), "") for letters in keypad.values())),
    )

    def get_letter_sets(symbols: Column) -> Column:
        symbol_array = F.regexp_extract_all(symbols, F.lit("(?s)."), 0)
        return F.transform(symbol_array, lambda symbol: letters_by_symbol[symbol])

    symbols = F.col(code_col)
    prefix_length = F.shiftright(F.length(code_col), 1)
    spelling_count = F.aggregate(
        get_letter_sets(symbols), F.lit(1.0), lambda acc, letters: acc * F.size(letters)
    )
    outcome = (
        F.when(
            symbols.isNull() | (F.translate(symbols, "".join(keypad), "") != ""),
            "invalid",
        )
        .when(spelling_count > max_spellings, "too_many")
        .otherwise("ok")
    )
    prefixes, suffixes = (
        F.explode_outer(
            F.when(
                F.col("outcome") == "ok", _enumerate_spellings(get_letter_sets(part))
            )
        )
        for part in (
            F.left(symbols, prefix_length),
            F.substr(symbols, prefix_length + 1),
        )
    )
    return (
        codes.withColumn("outcome", outcome)
        .withColumn("_start", prefixes)
        .repartition(get_task_count(codes.sparkSession))
        .withColumn("_end", suffixes)
        .select(
            *codes.drop(code_col).columns,
            F.concat("_start", "_end").alias("spelling"),
            "outcome",
        )
    )


def _encode_keypad_words(words: DataFrame, code_col: str) -> DataFrame:
    """Keep words made of ASCII letters, lower-case them and add their phone keypad code."""
    letters = "".join(PHONE_KEYPAD.values())
    digits = "".join(
        digit * len(key_letters) for digit, key_letters in PHONE_KEYPAD.items()
    )
    return (
        words.filter(is_full_match(F.col("word"), "[A-Za-z]+"))
        .withColumn("word", F.lower("word"))
        .withColumn(code_col, F.translate("word", letters, digits))
    )


def match_words(codes: DataFrame, code_col: str, words: DataFrame) -> DataFrame:
    """Add the sorted ``words`` that match each phone code, and their ``match_count``.

    Encoding the words instead of expanding the codes avoids exponential growth with code length.
    """
    candidates = _encode_keypad_words(words.select("word"), code_col).distinct()
    words_by_code = candidates.groupBy(code_col).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    matches = F.coalesce("words", F.array())
    return (
        LookupTable(checkpoint(words_by_code), [code_col])
        .attach(codes)
        .withColumns({"match_count": F.size(matches).cast("bigint"), "words": matches})
    )


def suggest_words(
    codes: DataFrame, code_col: str, word_counts: DataFrame, limit: int
) -> DataFrame:
    """Join each phone code to its top ``limit`` words, ranked by corpus frequency (``cnt``)."""
    counts = (
        _encode_keypad_words(word_counts, code_col)
        .groupBy(code_col, "word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    top_words = get_top_words(counts, code_col, limit).select(
        code_col,
        F.col("word_rank").alias("suggestion_no"),
        "word",
        F.col("share").alias("probability"),
    )
    return LookupTable(checkpoint(top_words), [code_col]).attach(codes, "inner")
