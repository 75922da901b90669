"""Read repeated elements from a large XML file in parallel, with strict well-formedness checks.

The file is split at each occurrence of the element's start tag. That text may also appear inside a
comment, which a task cannot detect from its own chunk. Each chunk therefore computes its end lexer
state for every possible start state, and chaining these transitions identifies the invalid splits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logloom.operators.joins import LookupTable
from logloom.scratch import checkpoint
from logloom.sources.tables import create_literal_df
from logloom.sources.text_files import read_numbered_lines
from logloom.sources.xml import extract_elements, collapse_elements, with_parsed_xml

# Start and end delimiters of unparsed sections. Lexer state 0 means outside any such section.
_SECTION_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
_LEXER_STATES = list(range(len(_SECTION_DELIMITERS) + 1))
_SECTION_START = "|".join(map(re.escape, _SECTION_DELIMITERS))
_WHOLE_SECTION = "|".join(
    ".*?".join(map(re.escape, pair)) for pair in _SECTION_DELIMITERS.items()
)
_UNCLOSED_SECTION = (
    rf"(?s)\A(?:[^<]++|(?>{_WHOLE_SECTION})|(?!{_SECTION_START})<)*+({_SECTION_START})?"
)


def _compute_end_states(text: Column) -> Column:
    """Return the lexer state at the end of ``text`` for each possible start state."""

    def scan_from_outside(remainder: Column) -> Column:
        opening = F.regexp_extract(remainder, _UNCLOSED_SECTION, 1)
        return F.array_position(F.lit(list(_SECTION_DELIMITERS)), opening).cast("int")

    def scan_from_inside(state: int, closing: str) -> Column:
        remainder = F.substr(text, F.instr(text, closing) + len(closing))
        return F.when(text.contains(closing), scan_from_outside(remainder)).otherwise(
            state
        )

    return F.array(
        scan_from_outside(text),
        *map(scan_from_inside, _LEXER_STATES[1:], _SECTION_DELIMITERS.values()),
    )


def _find_invalid_splits(
    transitions: Iterable[Row], chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset of each split that is not at a real start tag, with the last valid offset.

    Chunks absent from ``transitions`` start with the exact tag name and leave the state unchanged.
    """
    state, last_valid, prev_offset = 0, 0, -chunk_size
    for offset, is_false_match, end_states in transitions:
        omitted_offsets = range(prev_offset + chunk_size, offset, chunk_size)
        if state:
            yield from ((omitted, last_valid) for omitted in omitted_offsets)
        elif omitted_offsets:
            last_valid = omitted_offsets[-1]
        if state or is_false_match:
            yield offset, last_valid
        else:
            last_valid = offset
        state, prev_offset = end_states[state], offset


def _concat_chunks(df: DataFrame, group_key: Column) -> DataFrame:
    sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    return (
        df.groupBy(group_key.alias("group"))
        .agg(F.array_join(sorted_texts, ""))
        .toDF("place", "text")
    )


def _read_chunks(
    spark: SparkSession, path: str, name: str, chunk_size: int
) -> DataFrame:
    """Read the file as ``place, text`` chunks, split only at element start tags."""
    tag_prefix = f"<{name}"
    fragment_no = F.col("line_no")
    raw_df = read_numbered_lines(spark, path, per_file=False, separator=tag_prefix)
    text = F.when(fragment_no > 0, F.concat(F.lit(tag_prefix), "line")).otherwise(
        F.col("line")
    )
    fragments_df = raw_df.select(fragment_no.alias("place"), text.alias("text"))
    chunks_df = checkpoint(
        _concat_chunks(fragments_df, F.col("place") - F.col("place") % chunk_size)
    )

    is_false_match = (F.col("place") > 0) & ~F.col("text").rlike(
        rf"\A{tag_prefix}[\s/>]"
    )
    transitions_df = chunks_df.select(
        "place", is_false_match, _compute_end_states(F.col("text"))
    )
    nontrivial_df = transitions_df.toDF("place", "is_lookalike", "end_states").filter(
        F.col("is_lookalike") | (F.col("end_states") != F.lit(_LEXER_STATES))
    )
    if not (
        invalid_splits := list(
            _find_invalid_splits(sorted(nontrivial_df.collect()), chunk_size)
        )
    ):
        return chunks_df
    merge_targets = LookupTable(
        create_literal_df(spark, invalid_splits, "place bigint, head bigint"), ["place"]
    )
    return checkpoint(
        _concat_chunks(merge_targets.attach(chunks_df), F.coalesce("head", "place"))
    )


def _is_well_formed(chunks_df: DataFrame, name: str) -> bool:
    """Validate each chunk's elements in parallel, then the stubbed document outline in one task."""
    text = F.col("text")
    dummy_schema = "`unused` string"
    wrapped = F.format_string(
        "<all>%s</all>", F.array_join(extract_elements(text, name), "")
    )
    parsed_df = with_parsed_xml(
        chunks_df.withColumn("elements", wrapped), "elements", dummy_schema
    )
    outlines_df = parsed_df.withColumn(
        "text",
        F.when(F.isnotnull("document"), collapse_elements(text, name)).otherwise("<"),
    )
    document_df = with_parsed_xml(
        _concat_chunks(outlines_df, F.lit("all")), "text", dummy_schema
    )
    return not document_df.filter(F.isnotnull("document")).isEmpty()


def read_elements(
    spark: SparkSession, path: str, name: str, *, stretch_elements: int = 1024
) -> DataFrame:
    """Return ``element_no, xml`` for each element named exactly ``name``. Nesting is not supported.

    ``element_no`` increases in file order regardless of splits. Raises if the file is malformed.
    """
    chunks_df = _read_chunks(spark, path, name, stretch_elements)
    if not _is_well_formed(chunks_df, name):
        raise ValueError(f"The XML file {path} is malformed")
    elements_df = chunks_df.select(
        "place", F.posexplode(extract_elements(F.col("text"), name))
    )
    element_no = F.greatest(F.col("place") - 1, F.lit(0)) + F.col("pos")
    return elements_df.select(element_no.alias("element_no"), F.col("col").alias("xml"))
