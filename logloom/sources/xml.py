"""Strict parsing of XML documents stored in a string column."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.evaluation import prevent_inlining

# Element names cannot start with "@" or "#", so they never collide with these fields.
XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "columnNameOfCorruptRecord": "#malformed",
    "ignoreSurroundingSpaces": "false",
}

_COMMENT = r"<!--(?:[^-]++|-(?!-))*+-->"
_PROCESSING_INSTRUCTION = r"<\?(?:[^?]++|\?(?!>))*+\?>"
# Sections where tag-like text is not markup.
_UNPARSED_SECTION = (
    rf"{_COMMENT}|{_PROCESSING_INSTRUCTION}|<!\[CDATA\[(?:[^\]]++|\](?!\]>))*+\]\]>"
)
# Content allowed before and after the root element.
_PADDING = rf"[ \t\r\n]++|{_COMMENT}|{_PROCESSING_INSTRUCTION}"
_ROOT_START = rf"\A(?:{_PADDING}|<!DOCTYPE[^>]*+>)*+<([^\s/>]++)"
_QUOTED = "\"[^\"]*+\"|'[^']*+'"
_ATTRIBUTES = f"(?:[^\"'/>]++|{_QUOTED})*+"
_DOCUMENT_END = rf"(?:{_PADDING})*+\z"
_SENTINEL_TAG = "logloom-last-child"
_STUB = "<stub/>"


def _strip_bom(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def extract_root_name(text: Column) -> Column:
    """Return the name of a document's root element."""
    return F.regexp_extract(_strip_bom(text), _ROOT_START, 1)


def _build_element_pattern(name: str) -> str:
    end_tag = rf"</{name}\s*+>"
    content = rf"(?:[^<]++|{_UNPARSED_SECTION}|(?!{end_tag})<)*+"
    return rf"<{name}(?=[\s/>]){_ATTRIBUTES}(?:/>|>{content}{end_tag})"


def extract_elements(text: Column, name: str) -> Column:
    """Extract each ``name`` element's XML from a well-formed document. Nesting is not supported."""
    matches = F.regexp_extract_all(
        text, F.lit(f"{_UNPARSED_SECTION}|({_build_element_pattern(name)})"), 1
    )
    return F.array_remove(matches, "")


def collapse_elements(text: Column, name: str) -> Column:
    """Replace each run of consecutive ``name`` elements with at most two empty stubs.

    If the replaced elements are well-formed, the result is well-formed whenever the input is.
    """

    def collapse_token(token: Column) -> Column:
        return (
            F.when(token.rlike(rf"\A<{name}"), _STUB)
            .when(token.startswith("<!--"), "<!---->")
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"{_UNPARSED_SECTION}|{_build_element_pattern(name)}|[^<]++|<"), 0
    )
    stubbed = F.array_join(F.transform(tokens, collapse_token), "")
    return F.regexp_replace(
        stubbed, rf"{_STUB}(?:(?:\s|<!---->)*+{_STUB})++", _STUB * 2
    )


def _rename_case_variants(text: Column, names: list[str]) -> Column:
    """Rename elements and attributes that differ from one of ``names`` only by case.

    ``from_xml`` would otherwise match them case-insensitively. The regex consumes non-name content
    first and leaves it unchanged; each case variant is renamed by doubling it.
    """
    name_pattern = rf"(?:{'|'.join(names)})(?=[\s/>=])"
    skip_pattern = rf"(?:{_UNPARSED_SECTION}|>)[^<]*+|{_QUOTED}"
    return F.regexp_replace(
        text,
        rf"({skip_pattern})|(?<=[</\s])(?!{name_pattern})((?i){name_pattern})",
        "$0$2",
    )


def with_parsed_xml(df: DataFrame, xml_col: str, schema: str) -> DataFrame:
    """Parse ``xml_col`` into a ``document`` struct with untrimmed values, or null if malformed.

    ``schema`` lists the root's fields. Names must be backtick-quoted and are case-sensitive;
    attribute names start with ``@``. ``from_xml`` ignores content after the first element, so a
    sentinel child is inserted before the last closing tag. The parser reaches the sentinel only
    if that tag closes the root.
    """
    normalized = _rename_case_variants(
        _strip_bom(xml_col), re.findall(r"`@?(\w+)`", schema)
    )
    empty_root = rf"({_ROOT_START}{_ATTRIBUTES})/>(?={_DOCUMENT_END})"
    with_closing_tag = F.regexp_replace(normalized, empty_root, "$1></$2>")
    with_sentinel = F.regexp_replace(
        with_closing_tag, rf"</[^<>]++>{_DOCUMENT_END}", f"<{_SENTINEL_TAG}/>$0"
    )
    parsed = F.from_xml(
        with_sentinel,
        f"{schema}, `{_SENTINEL_TAG}` string, `#malformed` string",
        XML_OPTIONS,
    )
    document = F.col("document")
    is_well_formed = (
        document[_SENTINEL_TAG].isNotNull() & document["#malformed"].isNull()
    )
    parsed_df = df.withColumn("document", prevent_inlining(parsed))
    return parsed_df.withColumn("document", F.when(is_well_formed, document))
