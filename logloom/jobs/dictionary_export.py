"""Export dictionaries as a manifest and word lists that another installation can load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.scratch import checkpoint
from logloom.sources.dictionary_store import Dictionaries
from logloom.sources.manifests import (
    MANIFEST_END,
    MANIFEST_FILE,
    MANIFEST_START,
    build_entry_xml,
)
from logloom.sources.tables import create_literal_df
from logloom.sources.text_files import write_named_files
from logloom.sources.word_lists import encode_list_file_name, format_list_line


def manifest_lines(entries: DataFrame) -> DataFrame:
    """Build manifest ``file_name, sort_key, line`` rows: header, entries by name, then footer."""
    header_footer = create_literal_df(
        entries.sparkSession,
        [(MANIFEST_FILE, "0", MANIFEST_START), (MANIFEST_FILE, "2", MANIFEST_END)],
        "file_name string, sort_key string, line string",
    )
    sort_key = F.concat(F.lit("1"), "dict_name")
    return header_footer.union(
        entries.select(F.lit(MANIFEST_FILE), sort_key, build_entry_xml())
    )


def export_dictionaries(dictionaries: Dictionaries, path: str) -> str:
    """Write a manifest and one sorted ``NAME.txt`` per dictionary, and return the manifest path.

    Words containing line breaks are skipped because word lists are newline-delimited.
    """
    words = dictionaries.words.filter(~F.col("word").rlike(r"[\r\n]"))
    non_empty_word = F.nullif("word", F.lit(""))
    stats = words.groupBy("dict_name").agg(
        F.count("*").alias("num_values"),
        F.min(non_empty_word).alias("min_value"),
        F.max(non_empty_word).alias("max_value"),
    )
    catalog = dictionaries.catalog.withColumn(
        "file_name", encode_list_file_name(F.col("dict_name"))
    )
    entries = checkpoint(
        catalog.join(stats, "dict_name", "left").fillna(0, ["num_values"])
    )
    word_lines = words.join(catalog, "dict_name").select(
        "file_name", "word", format_list_line(F.col("word"))
    )
    lines = manifest_lines(entries).union(word_lines)
    file_names = entries.select("file_name")
    write_named_files(
        lines,
        F.col("line"),
        path,
        F.col("file_name"),
        ["sort_key"],
        required=file_names,
    )
    return f"{path}/{MANIFEST_FILE}"
