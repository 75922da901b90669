"""Tokenizers and other string column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def whitespace_tokens(text: Column) -> Column:
    """Split text into non-empty tokens on spaces, tabs, line breaks and form feeds."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\n\r\f]+"), 0)


def space_tokens(text: Column) -> Column:
    """Split text into tokens on single spaces.

    Leading and interior empty tokens are kept and trailing ones are dropped, so a string of only
    spaces yields no tokens. An empty string yields a single empty token.
    """
    trimmed = F.rtrim(text)
    only_spaces = (trimmed == "") & (text != "")
    return F.when(only_spaces, F.array()).otherwise(F.split(trimmed, " "))


def strip_controls(text: Column) -> Column:
    """Strip all characters up to U+0020 from both ends (``trim`` only strips spaces)."""
    # Checking the first and last bytes is far cheaper than btrim, which decodes the whole string.
    utf8 = text.cast("binary")
    is_trimmed = F.least(F.substring(utf8, 1, 1), F.substring(utf8, -1, 1)) > b" "
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_SPACE_AND_CONTROLS)))


def escape_quotes(text: Column) -> Column:
    """Escape single quotes for a SQL string literal by doubling them."""
    return F.replace(text, F.lit("'"), F.lit("''"))


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Avoids ``$``, which allows a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs. Malformed input is returned unchanged."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def register_lower_case(spark: SparkSession, name: str = "to_lower_case") -> None:
    """Register a null-safe lowercase SQL UDF, which Catalyst inlines."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION IDENTIFIER(:name)(text STRING) "
        "RETURNS STRING RETURN lower(text)",
        {"name": name},
    )
