"""Small synthetic corpora with edge cases that every operator must handle."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import create_literal_df
from tests.support import table_rows

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ko ri mu té sa ñi lo ve zu 語 dra".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_no text_hash row spans words seed place start window fingerprint statistics score label"
    " block bucket ids shard topic id vector hash payload content original"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text for a seed. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, generate_text(9004, 30_000)),
    (9005, generate_text(9005, 60)),
    (9005, generate_text(9005, 60)),
    (9006, generate_text(9006, 60)),
    (9006, generate_text(9007, 60)),
    (None, generate_text(9008, 60)),
    (None, None),
    (-5, "nul\0byte 🙂"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one whose name needs quoting."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def read_documents(data_dir: str) -> list[Row]:
    return [(row["doc_id"], row["text"]) for row in table_rows(data_dir, "documents")]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))
