"""Document keys shared by the corpus operators.

A corpus has the columns ``doc_id`` and ``text``. All operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Rows with duplicate or null ids are distinct documents if their texts differ. They are ordered
  by text hash, with null ids last.
- Rows with the same id and text get the same result. Operators that compare documents treat them
  as one document, while operators that count, pack or store text process every row.
- Extra columns, regardless of name, are ignored by reports and passed through by filters.
- An empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite key that identifies and orders documents.
KEY_COLUMNS = ["doc_no", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the expressions that compute ``KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    return [
        F.coalesce(document_id(), F.lit(_NULL_ID_SENTINEL)).alias("doc_no"),
        F.xxhash64(document_text(), F.isnull("doc_id")).alias("text_hash"),
    ]


def nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def unnest_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")
