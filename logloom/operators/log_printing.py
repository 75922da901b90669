"""Format typed request records as log lines and validate log format templates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logloom.functions import templates
from logloom.functions.evaluation import limit_codegen_method_size
from logloom.functions.log_fields import FIELD_FORMATS
from logloom.functions.text import strip_controls
from logloom.operators.joins import LookupTable
from logloom.scratch import checkpoint
from logloom.sources.tables import evaluate_constant


def parse_line_layout(spark: SparkSession, log_format: str | None) -> list[Row]:
    """Parse a template into slots once, so that formatting compiles to plain expressions."""
    slots = evaluate_constant(
        spark, templates.template_slots(F.lit(log_format).cast("string"))
    )
    if slots is None:
        raise ValueError(f"Malformed log template: {log_format!r}")
    return slots


def _concat_parts(parts: Iterable[Column | str]) -> Column:
    """Merge adjacent literals and build a single flat concat, so each byte is copied once."""
    columns = []
    for is_literal, group in groupby(parts, key=lambda part: isinstance(part, str)):
        if not is_literal:
            columns += group
        elif text := "".join(group):
            columns.append(F.lit(text))
    return columns[0] if len(columns) == 1 else F.concat(*columns)


def _fill_slot(slot: Row | Column, text: Column) -> list[Column | str]:
    """Render ``text`` in a slot. Null becomes a dash with the wrapper but no prefix or suffix."""
    rendered = F.coalesce(
        _concat_parts([slot["prefix"], text, slot["suffix"]]), F.lit("-")
    )
    return [slot["wrapper"], rendered, slot["wrapper"]]


def format_line(
    layout: Sequence[Row], get_value: Callable[[int, str], Column]
) -> Column:
    """Format a fixed-layout line; ``get_value(slot_no, field)`` supplies each typed value."""
    parts = []
    for slot_no, slot in enumerate(layout):
        fmt = FIELD_FORMATS.get(slot.form)
        parts += [
            " ",
            *(
                _fill_slot(slot, fmt.text(get_value(slot_no, fmt.field)))
                if fmt
                else "-"
            ),
        ]
    return strip_controls(_concat_parts(parts[1:]))


def _format_slot(slot: Column, get_value: Callable[[str], Column]) -> Column:
    """Format one slot of a per-row layout, evaluating only the field format it specifies."""
    values = {
        field: get_value(field)
        for field in {fmt.field for fmt in FIELD_FORMATS.values()}
    }
    texts = limit_codegen_method_size(
        [fmt.text(values[fmt.field]) for fmt in FIELD_FORMATS.values()]
    )
    # The condition stops Spark from precomputing the formats' common subexpressions for every slot.
    selected_text = F.when(slot["form_no"] > 0, F.elt(slot["form_no"], *texts))
    return _concat_parts(_fill_slot(slot, selected_text))


def _get_field_column(_slot: Column, _slot_no: Column, field: str) -> Column:
    return F.col(field)


def with_formatted_line(
    df: DataFrame,
    output_col: str,
    slots_col: str,
    get_value: Callable[[Column, Column, str], Column] = _get_field_column,
) -> DataFrame:
    """Add a log line formatted with each row's layout in ``slots_col``.

    ``get_value(slot, slot_no, field)`` supplies each typed value, by default the field's column.
    """
    parts = F.transform(
        slots_col, lambda slot, i: _format_slot(slot, partial(get_value, slot, i))
    )
    formatted_df = df.withColumn(output_col, F.array_join(parts, " "))
    return formatted_df.withColumn(output_col, strip_controls(F.col(output_col)))


def format_records(spark: SparkSession, log_format: str | None) -> Column:
    """Format each record as a log line, reading each field from the column of the same name."""
    return format_line(
        parse_line_layout(spark, log_format), lambda _, field: F.col(field)
    )


def find_malformed_templates(log_templates: DataFrame) -> DataFrame:
    """Return the rows with a malformed ``log_format``, with the error in ``problem``."""
    error = templates.template_error(F.col("log_format"))
    return log_templates.withColumn("problem", error).filter(F.isnotnull("problem"))


def format_by_template(records: DataFrame, log_templates: DataFrame) -> DataFrame:
    """Add ``log_value``, formatted with the template matching each record's ``template_id``.

    Each template is parsed once and joined to its records, so any number of templates is supported.
    The result is null for malformed or unknown templates.
    """
    slots = templates.template_slots(F.col("log_format")).alias("_slots")
    layouts = LookupTable(
        checkpoint(log_templates.select("template_id", slots)), ["template_id"]
    )
    return with_formatted_line(layouts.attach(records), "log_value", "_slots").drop(
        "_slots"
    )


def validate_templates(df: DataFrame, template_col: str) -> DataFrame:
    """Explode a template column into one row per token, with its parts and validation result."""
    template = F.col(template_col)
    token = F.col("token")
    tokens_df = df.withColumn("nickname", templates.template_nickname(template)).select(
        "*",
        F.posexplode(templates.template_tokens(template)).alias("token_no", "token"),
    )
    return tokens_df.select(
        *df.drop(template_col).columns,
        "token_no",
        templates.token_directive(token).alias("directive"),
        templates.token_modifier(token).alias("modifier"),
        templates.token_wrapper(token).alias("wrapper"),
        templates.token_argument(token).alias("argument"),
        "nickname",
        templates.classify_token(token).alias("verdict"),
    )
