"""The settings of log-generation runs, in Hadoop's ``<configuration>`` XML format."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import parse_integer
from logloom.functions.text import is_full_match, strip_controls
from logloom.sources.xml import with_parsed_xml

DEFAULT_FILE_NAME = "access.log"

_CONFIG_SCHEMA = (
    "`property` array<struct<`name`: array<string>, `value`: array<string>>>"
)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for one run. Defaults apply to settings omitted from the file."""

    total_lines: int = 3000
    maps_num: int = 3
    parallelism: int = 2
    is_compress: bool = False
    log_format: str | None = None
    file_name: str | None = None
    output_path: str | None = None


SETTING_COLUMNS = [field.name for field in fields(RunSettings)]


def _get_reversed_properties() -> Column:
    """Return the document's non-empty properties as ``struct<key, text>``, in reverse order."""

    def to_key_value(prop: Column) -> Column:
        name = F.get(prop["name"], 0)
        value = F.get(prop["value"], 0)
        return F.struct(name.alias("key"), value.alias("text"))

    properties = F.transform("document.property", to_key_value)
    return F.reverse(F.filter(properties, lambda prop: prop["text"] != ""))


def _get_setting(name: str) -> Column:
    """Return the last non-empty value of the named property."""
    return F.get("_given.text", F.array_position("_given.key", name) - 1)


def _get_int_setting(name: str, default: int) -> Column:
    return parse_integer(
        strip_controls(F.coalesce(_get_setting(name), F.lit(str(default))))
    )


def with_settings(runs_df: DataFrame, xml_col: str = "config_xml") -> DataFrame:
    """Replace an XML column with typed settings and a ``problem`` message, null if valid."""
    parsed_df = with_parsed_xml(runs_df, xml_col, _CONFIG_SCHEMA).withColumn(
        "_given", _get_reversed_properties()
    )
    typed_df = parsed_df.withColumns(
        {
            "total_lines": _get_int_setting("totalLines", RunSettings.total_lines),
            "maps_num": _get_int_setting("maps_num", RunSettings.maps_num),
            "parallelism": _get_int_setting("parallelism", RunSettings.parallelism),
            "is_compress": F.coalesce(
                is_full_match(strip_controls(_get_setting("isCompress")), "(?i)true"),
                F.lit(False),
            ),
            "log_format": _get_setting("logFormat"),
            "file_name": _get_setting("fileName"),
            "output_path": _get_setting("outputPath"),
        }
    )
    validation_error = (
        F.when(F.isnull("document"), "the settings are not well-formed XML")
        .when(F.isnull("total_lines"), "totalLines is not a number")
        .when(F.zeroifnull("maps_num") == 0, "maps_num is not a positive number")
        .when(F.zeroifnull("parallelism") == 0, "parallelism is not a positive number")
    )
    return typed_df.withColumn("problem", validation_error).drop(
        xml_col, "document", "_given"
    )


def read_settings(spark: SparkSession, path: str) -> RunSettings:
    """Read the settings from a single file. Raise ``ValueError`` if they are invalid."""
    rows = with_settings(spark.read.text(path, wholetext=True), "value").take(2)
    if len(rows) != 1:
        raise ValueError(f"{path} is not one settings file")
    if rows[0].problem:
        raise ValueError(f"{path}: {rows[0].problem}")
    return RunSettings(*(rows[0][name] for name in SETTING_COLUMNS))
