"""Dictionary manifests: XML with one ``DataDictionary`` element per dictionary.

Both readers return ``entry_id`` and ``valid``, plus parsed fields for valid entries or the raw
``entry_xml`` for invalid ones. A valid entry has a ``name`` attribute and ``code`` and ``tag``
child elements.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import parse_integer
from logloom.functions.text import is_full_match
from logloom.sources.xml import XML_OPTIONS, extract_root_name, with_parsed_xml
from logloom.sources.xml_files import read_elements

MANIFEST_FILE = "manifest.xml"
MANIFEST_START = '<?xml version="1.0" encoding="UTF-8"?>\n<DataDictionaries>'
MANIFEST_END = "</DataDictionaries>"

_ENTRY_TAG = "DataDictionary"
# Maps each child element of an entry to its output column.
_CHILD_TAG_TO_COLUMN = {
    "code": "code",
    "vtype": "vtype",
    "minvalue": "min_value",
    "maxvalue": "max_value",
    "tag": "tag",
    "case": "case_flag",
}
# Marks an exported entry whose text values are URL-encoded.
_ESCAPING_ATTRIBUTE = "@logloom-escaping"
_ENTRY_SCHEMA = (
    f"`@name` string, `@numvalues` string, `{_ESCAPING_ATTRIBUTE}` string, "
    + ", ".join(f"`{child_tag}` array<string>" for child_tag in _CHILD_TAG_TO_COLUMN)
)
# Characters that are illegal in XML or that a parser would normalize.
_UNSAFE_IN_XML = r"[\x00-\x1F\x{FFFE}\x{FFFF}]"


def _parse_entry_fields(
    entries: DataFrame, decode: Callable[[Column], Column]
) -> DataFrame:
    entry = F.col("document")
    raw_fields = {"dict_name": entry["@name"]}
    raw_fields.update(
        {
            column: F.get(entry[child_tag], 0)
            for child_tag, column in _CHILD_TAG_TO_COLUMN.items()
        }
    )
    has_required_fields = F.concat(
        raw_fields["dict_name"], raw_fields["code"], raw_fields["tag"]
    ).isNotNull()
    parsed_fields = {column: decode(text) for column, text in raw_fields.items()}
    parsed_fields["num_values"] = parse_integer(entry["@numvalues"])
    return (
        with_parsed_xml(entries, "entry_xml", _ENTRY_SCHEMA)
        .withColumn(
            "valid",
            has_required_fields & (extract_root_name(F.col("entry_xml")) == _ENTRY_TAG),
        )
        .select(
            "entry_id",
            F.when(~F.col("valid"), F.col("entry_xml")).alias("entry_xml"),
            "valid",
            *(
                F.when(F.col("valid"), value).alias(column)
                for column, value in parsed_fields.items()
            ),
        )
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse ``entry_id, entry_xml`` rows, tolerating null or malformed XML."""
    return _parse_entry_fields(entries, lambda text: text)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest of any size, assigning IDs in document order. Fails on malformed XML."""
    is_url_encoded = F.col("document")[_ESCAPING_ATTRIBUTE] == "url"
    return _parse_entry_fields(
        read_elements(spark, path, _ENTRY_TAG).toDF("entry_id", "entry_xml"),
        lambda text: F.when(is_url_encoded, F.try_url_decode(text)).otherwise(text),
    )


def case_sensitive(case_flag: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean; other values become null."""
    return F.when(
        is_full_match(case_flag, "(?i)true|false"), case_flag.try_cast("boolean")
    )


def build_entry_xml() -> Column:
    """Serialize a row of entry fields as a manifest element, omitting null fields.

    If an entry contains XML-unsafe characters, all its text values are URL-encoded and a marker
    attribute tells ``read_manifest`` to decode them.
    """
    field_to_column = {"@name": "dict_name", **_CHILD_TAG_TO_COLUMN}
    needs_encoding = F.concat_ws("", *field_to_column.values()).rlike(_UNSAFE_IN_XML)
    name, *children = (
        F.when(needs_encoding, F.url_encode(column))
        .otherwise(F.col(column))
        .alias(field)
        for field, column in field_to_column.items()
    )
    attributes = F.col("num_values").alias("@numvalues"), F.when(
        needs_encoding, "url"
    ).alias(_ESCAPING_ATTRIBUTE)
    options = {
        "rowTag": _ENTRY_TAG,
        "indent": "",
        "attributePrefix": XML_OPTIONS["attributePrefix"],
    }
    return F.rtrim(
        F.to_xml(F.struct(name, *attributes, *children), options), F.lit("\n")
    )


def invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the IDs and raw XML of invalid entries."""
    return entries.filter(~F.col("valid")).select("entry_id", "entry_xml")
