"""Word lists: a folder with one UTF-8 file ``NAME.txt`` per dictionary and one word per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import is_full_match, percent_decode, strip_controls
from logloom.sources.filesystem import Folder
from logloom.sources.tables import create_literal_df
from logloom.sources.text_files import read_lines

_EXTENSION = ".txt"
_EMPTY_NAME = "%"
# Patterns that URL encoding leaves unescaped but Spark treats as a glob or a hidden file.
_EXTRA_ESCAPES = {r"\*": "%2A", r"\A_": "%5F", r"\A\.": "%2E", r"\A\z": _EMPTY_NAME}


def encode_list_file_name(dict_name: Column) -> Column:
    """Build a dictionary's file name, percent-encoding anything that makes it invalid or hidden."""
    stem = F.translate(F.url_encode(dict_name), "+", " ")
    for pattern, escape in _EXTRA_ESCAPES.items():
        stem = F.regexp_replace(stem, pattern, escape)
    is_safe = is_full_match(dict_name, r"[A-Za-z0-9][\w -]*")
    return F.concat(F.when(is_safe, dict_name).otherwise(stem), F.lit(_EXTENSION))


def format_list_line(word: Column) -> Column:
    """Format a word as a line. An empty word is written as a space, which is trimmed on read."""
    return F.when(word == "", " ").otherwise(word)


def _with_dict_name(df: DataFrame) -> DataFrame:
    stem = F.left("file_name", F.length("file_name") - len(_EXTENSION))
    dict_name = F.when(stem == _EMPTY_NAME, "").otherwise(percent_decode(stem))
    return df.filter(F.col("file_name").endswith(_EXTENSION)).withColumn(
        "dict_name", dict_name
    )


def _words(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines_df.filter(line != "").select(
        "dict_name", strip_controls(line).alias("word")
    )


def read_word_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty line as ``dict_name, word``, trimming words and keeping duplicates."""
    return _words(_with_dict_name(read_lines(spark, path)))


def read_word_list_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``dict_name`` of every word list in a folder, including empty lists."""
    names = ((name,) for name in Folder(spark, path).names())
    return _with_dict_name(create_literal_df(spark, names, "file_name string")).select(
        "dict_name"
    )


def parse_raw_lines(raw_df: DataFrame) -> DataFrame:
    """Parse ``dict_name, raw_line`` rows using the same rules as ``read_word_lists``."""
    return _words(raw_df.withColumn("line", F.explode(F.split("raw_line", r"[\r\n]"))))
