"""Text corpus queries: word counts, co-occurrence and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.jobs.dictionary_sync import upsert_dictionaries
from logloom.operators import combinations
from logloom.operators.dictionaries import compute_corpus_coverage, prepare_dictionaries
from logloom.operators.sketches import heavy_hitters
from logloom.operators.word_counts import (
    count_words,
    split_words,
    get_top_words,
    estimate_vocabulary_sizes,
)
from logloom.operators.word_pool import MAX_WORD_LENGTH
from logloom.scratch import checkpoint, new_scratch_path
from logloom.sources.dictionary_store import DictionaryStore, read_dictionaries
from logloom.sources.tables import read_table


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", spread=True)


def _count_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents", spread=True)
    return count_words(documents, "text", by=["lang"], lower_case=True)


def top_words_per_language(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most frequent words per language, ignoring case."""
    return get_top_words(_count_words_by_language(spark, data_dir), "lang", limit)


def vocabulary_to_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each language's vocabulary as the dictionary ``vocab_<lang>`` and return its words."""
    counts = _count_words_by_language(spark, data_dir).filter(F.isnotnull("lang"))
    vocabularies = counts.withColumn("dict_name", F.concat(F.lit("vocab_"), "lang"))
    entries = prepare_dictionaries(vocabularies, MAX_WORD_LENGTH)
    upsert_dictionaries(
        DictionaryStore(spark, output or new_scratch_path(spark, "dictionaries")),
        checkpoint(entries.select("dict_name", F.col("lang").alias("code")).distinct()),
        entries,
    )
    return entries.select("dict_name", "ordinal", "word", "cnt")


def dictionary_corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dictionary's corpus coverage and how many of its entries occur in the corpus."""
    counts = checkpoint(
        count_words(_read_text_lines(spark, data_dir), "line", lower_case=True)
    )
    return compute_corpus_coverage(read_dictionaries(spark, data_dir), counts)


def word_pair_counts(
    spark: SparkSession, data_dir: str, min_lines: int = 5
) -> DataFrame:
    """Return the word pairs that co-occur in at least ``min_lines`` lines, with their counts."""
    return combinations.count_word_pairs(
        _read_text_lines(spark, data_dir), "line", min_lines
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per file and for the whole corpus."""
    return estimate_vocabulary_sizes(
        _read_text_lines(spark, data_dir), "line", "file_id"
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate which words make up at least ``min_share`` of the corpus, without a full count."""
    words = split_words(_read_text_lines(spark, data_dir), "line")
    return heavy_hitters(words, F.col("word"), min_share).toDF(
        "word", "cnt_estimate", "total_words"
    )
