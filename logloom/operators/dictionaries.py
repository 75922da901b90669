"""Sort, index and profile dictionaries.

``words`` always has the columns ``dict_name, word``. Words sort by code point; case-insensitive
sorting uses the lower-cased word, then the original as a tiebreaker. Duplicates are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import parse_integer
from logloom.functions.text import escape_quotes
from logloom.operators.joins import LookupTable
from logloom.operators.ordering import number_rows
from logloom.scratch import checkpoint
from logloom.sources.dictionary_store import Dictionaries


def collation_key(text: Column, case_sensitive: Column | bool) -> Column:
    """Return the comparison key for a word or bound, lower-cased unless ``case_sensitive``."""
    return F.when(F.lit(case_sensitive), text).otherwise(F.lower(text))


def prepare_dictionaries(
    words: DataFrame, max_length: int, case_sensitive: bool = True
) -> DataFrame:
    """Drop words over ``max_length`` and add a per-dictionary ``ordinal`` and ``value_count``."""
    filtered = words.filter(F.length("word") <= max_length)
    if not case_sensitive:
        filtered = filtered.withColumn("_folded", F.lower("word"))
    sort_cols = ["word"] if case_sensitive else ["_folded", "word"]
    numbered = number_rows(
        filtered, sort_cols, "ordinal", by=["dict_name"], size_name="value_count"
    )
    return numbered.drop("_folded")


def count_word_copies(words: DataFrame) -> DataFrame:
    """Count the occurrences of each word per dictionary as ``copies``."""
    return words.groupBy("dict_name", "word").agg(F.count("*").alias("copies"))


def _join_stats_to_catalog(
    catalog: DataFrame, stats: DataFrame, count_cols: list[str]
) -> DataFrame:
    return (
        catalog.select("dict_name")
        .join(stats, "dict_name", "left")
        .fillna(0, count_cols)
    )


def dictionary_sizes(dictionaries: Dictionaries) -> DataFrame:
    """Return the ``word_count`` of every dictionary, including duplicates."""
    sizes = dictionaries.words.groupBy("dict_name").agg(
        F.count("*").alias("word_count")
    )
    return _join_stats_to_catalog(dictionaries.catalog, sizes, ["word_count"])


def build_sql_literals(dictionaries: Dictionaries, max_length: int) -> DataFrame:
    """Return distinct words ``escaped`` for SQL, with an ``int_value`` for integer dictionaries."""
    word = F.col("word")
    word_counts = count_word_copies(
        dictionaries.words.filter(F.length(word) <= max_length)
    )
    return word_counts.join(dictionaries.catalog, "dict_name").select(
        *word_counts.columns,
        escape_quotes(word).alias("escaped"),
        F.when(F.col("vtype") == "Integer", parse_integer(word, signs="+-")).alias(
            "int_value"
        ),
    )


def audit_declarations(
    dictionaries: Dictionaries, latest_entries: DataFrame
) -> DataFrame:
    """Compare each dictionary's actual size and value range with its manifest entry."""
    declared = checkpoint(
        latest_entries.select("dict_name", "num_values", "min_value", "max_value")
    )
    word = F.col("word")
    is_out_of_bounds = (word < F.col("min_value")) | (
        word > F.nullif("max_value", F.lit(""))
    )
    actual_stats = (
        LookupTable(declared, ["dict_name"])
        .attach(count_word_copies(dictionaries.words))
        .groupBy("dict_name")
        .agg(
            F.sum("copies").alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.min(word).alias("min_word"),
            F.max(word).alias("max_word"),
            F.sum(F.when(is_out_of_bounds, F.col("copies"))).alias("outside_bounds"),
        )
    )
    count_cols = ["word_count", "distinct_words", "outside_bounds"]
    return (
        _join_stats_to_catalog(dictionaries.catalog, actual_stats, count_cols)
        .join(declared, "dict_name", "left")
        .select(
            *actual_stats.drop("outside_bounds").columns,
            F.col("num_values").alias("declared_count"),
            (F.col("num_values") == F.col("word_count")).alias("count_matches"),
            "outside_bounds",
        )
    )


def compute_corpus_coverage(
    dictionaries: Dictionaries, corpus_counts: DataFrame
) -> DataFrame:
    """Compute each dictionary's coverage of a corpus, given its lower-cased word counts."""
    entries = dictionaries.words.withColumn("word", F.lower("word")).distinct()
    usage_stats = (
        entries.join(corpus_counts, "word", "left")
        .groupBy("dict_name")
        .agg(
            F.count("*").alias("entries"),
            F.count("cnt").alias("entries_seen"),
            F.sum("cnt").alias("occurrences"),
        )
    )
    corpus_size = corpus_counts.agg(F.sum("cnt")).scalar()
    count_cols = ["entries", "entries_seen", "occurrences"]
    return _join_stats_to_catalog(
        dictionaries.catalog, usage_stats, count_cols
    ).withColumn("coverage", F.try_divide("occurrences", corpus_size))
