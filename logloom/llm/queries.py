"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Tokenizer
files are loaded from ``tokenizer_dir``, by default the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.decontamination import contamination_report, match_benchmark
from logloom.llm.html_text import extract_main_text
from logloom.llm.jaccard_join import JaccardRule, similarity_groups
from logloom.llm.language_model import NgramModel
from logloom.llm.neighbors import nearest_neighbors
from logloom.llm.packing import pack_documents
from logloom.llm.quality import (
    ACCEPTANCE_THRESHOLD,
    document_statistics,
    train_quality_model,
)
from logloom.llm.repeats import find_repeats, build_repeat_report
from logloom.llm.simhash import find_near_duplicate_groups
from logloom.llm.token_files import TokenStore
from logloom.llm.tokens import DocumentEncoder
from logloom.llm.warc import read_archives, write_archives
from logloom.scratch import materialize, new_scratch_path
from logloom.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _load_encoder(
    file_name: str, eos_id: int, tokenizer_dir: str | None
) -> DocumentEncoder:
    return DocumentEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name), eos_id
    )


def packing_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the encoder for sequence packing: end-of-word BPE with EOS token id 1."""
    return _load_encoder("word_bpe_49k.json", 1, tokenizer_dir)


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of document ids held out for evaluation."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing two mismatches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = match_benchmark(_read_documents(spark, data_dir), benchmark)
    return contamination_report(read_table(spark, data_dir, "documents"), overlaps)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict the probability that each document is high quality."""
    statistics = materialize(document_statistics(_read_documents(spark, data_dir)))
    model = train_quality_model(statistics, training_labels(spark, data_dir))
    score = model.score(F.col("statistics")).alias("score")
    scored_df = statistics.select("doc_id", is_held_out().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), 5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the rest."""
    repeats = find_repeats(_read_documents(spark, data_dir), window=100)
    return build_repeat_report(_read_documents(spark, data_dir), repeats).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, then read back the metadata of each record."""
    output = output or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages", spread=True), output)
    return read_archives(spark, output, with_payload=False).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    encoder = packing_encoder(tokenizer_dir)
    return pack_documents(
        _read_documents(spark, data_dir), encoder, window=2048, with_ids=False
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as byte-level BPE token ids with EOS id 2, then read the files back."""
    store = TokenStore(spark, output or new_scratch_path(spark, "tokens"))
    encoder = _load_encoder("byte_bpe_50k.json", 2, tokenizer_dir)
    store.write(read_table(spark, data_dir, "documents"), encoder)
    return store.read(with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages", spread=True))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a leave-one-out trigram model of the corpus."""
    return NgramModel.score_against_rest(_read_documents(spark, data_dir), order=3)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its group at Jaccard similarity >= 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return similarity_groups(documents, JaccardRule(shingle_words=5, similarity=0.8))
