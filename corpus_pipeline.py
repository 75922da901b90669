"""Turn raw documents into packed training sequences using the ``logloom.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.decontamination import drop_contaminated, match_benchmark
from logloom.llm.packing import pack_documents
from logloom.llm.quality import document_statistics, train_quality_model
from logloom.llm.queries import packing_encoder, training_labels
from logloom.llm.repeats import find_repeats, remove_repeats
from logloom.llm.simhash import drop_near_duplicates
from logloom.scratch import new_scratch_path, store_table
from logloom.session import build_session
from logloom.sources.filesystem import Folder
from logloom.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    model = train_quality_model(
        document_statistics(docs), training_labels(spark, sf_dir)
    )
    return model.keep_good(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents by SimHash, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and update ``n_chars``."""
    deduplicated_df = remove_repeats(docs, find_repeats(docs, window=100))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, match_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return pack_documents(docs, packing_encoder(), window=2048)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's result to ``output_dir/<stage>``.

    Completed stages are skipped. See ``logloom.llm.documents`` for how null, empty, duplicate and
    very long rows are handled. Documents with no words are dropped in the first stage.
    """
    output_folder = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        if not output_folder.exists(name):
            with output_folder.temporary_child("_unfinished") as staging_folder:
                store_table(stage(spark, docs, sf_dir), f"{staging_folder.path}/{name}")
                staging_folder.rename(name, f"../{name}")
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
