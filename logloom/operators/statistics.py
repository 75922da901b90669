"""Exact, mergeable and quantile column statistics for a table or its partitions.

Each result has one row per group and ``column_name``. Exact statistics report min/max for strings,
and numeric min/max for integers and timestamps. Mergeable ones cover every orderable type.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from logloom.functions.sort_keys import decode_sort_key, has_sort_key, encode_sort_key
from logloom.functions.text import quote_name
from logloom.operators.sketches import SKETCH_BITS
from logloom.sources.tables import create_literal_df

# A KLL sketch of this size has a rank error below 0.1%, and keeps 64-bit values exact.
_QUANTILE_SKETCH_SIZE = 4096
# Min/max column suffixes in output order, mapped to (source types, lossless common type).
_MIN_MAX_TYPES = {
    "number": (IntegralType, LongType()),
    "double": ((FloatType, DoubleType), DoubleType()),
    "decimal": (DecimalType, None),
    "date": (DateType, DateType()),
    "time": (TimestampNTZType, TimestampNTZType()),
    "instant": (TimestampType, TimestampType()),
    "duration": (DayTimeIntervalType, DayTimeIntervalType()),
    "months": (YearMonthIntervalType, None),
    "flag": (BooleanType, BooleanType()),
    "text": (StringType, StringType()),
    "bytes": (BinaryType, BinaryType()),
}


def require_columns(columns: Sequence[str], available: Collection[str]) -> None:
    if unknown := [name for name in columns if name not in available]:
        raise ValueError(f"Unknown columns: {', '.join(unknown)}")


def _to_number_text_pairs(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[Column, Column]]:
    """Map each column to a (bigint, string) pair of expressions, one of which is always null."""
    require_columns(columns, df.columns)
    null_number = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    pairs = {}
    for name in columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            pairs[name] = F.col(name).cast("bigint"), null_text
        elif isinstance(data_type, TimestampType):
            pairs[name] = F.unix_micros(name), null_text
        elif isinstance(data_type, (FloatType, DoubleType)):
            # Adding zero normalizes -0.0 to 0.0.
            pairs[name] = null_number, (F.col(name) + 0.0).cast("string")
        else:
            pairs[name] = null_number, F.col(name).cast("string")
    return pairs


def _fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], *count_cols: str
) -> DataFrame:
    """Ensure every column has a row, with zero counts if there was nothing to aggregate."""
    names_df = create_literal_df(stats.sparkSession, zip(columns), "column_name string")
    return names_df.join(stats, "column_name", "left").fillna(
        0, ["row_count", "null_count", *count_cols]
    )


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact counts, min/max values and string lengths in a single scan.

    Timestamps are in epoch microseconds. Types other than timestamps, integers and strings get
    counts only. Rows are pre-aggregated by value, so a large group cannot skew the shuffle.
    """
    pairs = _to_number_text_pairs(df, columns)
    stack_args = [
        arg for i, pair in enumerate(pairs.values()) for arg in (F.lit(i), *pair)
    ]
    value_counts = (
        df.select(
            *by,
            F.stack(F.lit(len(pairs)), *stack_args).alias(
                "_column", "_number", "_text"
            ),
        )
        .groupBy(*by, "_column", "_number", "_text")
        .agg(F.count("*").alias("_copies"))
    )
    is_text = F.lit(
        [isinstance(df.schema[name].dataType, StringType) for name in pairs]
    )
    text = F.when(F.get(is_text, "_column"), F.col("_text"))
    frequency = F.col("_copies")
    length = F.length(text).cast("bigint")
    is_not_null = F.isnotnull("_number") | F.isnotnull("_text")
    non_null_count = F.sum(F.when(is_not_null, frequency).otherwise(0))
    stats = value_counts.groupBy(*by, "_column").agg(
        F.get(F.lit(list(pairs)), "_column").alias("column_name"),
        F.sum(frequency).alias("row_count"),
        (F.sum(frequency) - non_null_count).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.min("_number").alias("min_number"),
        F.max("_number").alias("max_number"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
        F.try_divide(F.sum(length * frequency), non_null_count).alias("avg_length"),
        F.max(length).alias("max_length"),
    )
    stats = stats.drop("_column")
    return stats if by else _fill_missing_column_stats(stats, columns, "distinct_count")


def _aggregate_and_unpivot(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggregates: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Aggregate all columns in wide format, then unpivot to one row per group and column."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            *(
                expr.alias(alias)
                for alias, expr in build_aggregates(number, text).items()
            ),
        )
        for name, (number, text) in _to_number_text_pairs(df, columns).items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def compute_integer_totals(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute counts, min/max and sums of integer columns in one streaming-compatible aggregation."""

    def build_aggregates(number: Column, _: Column) -> dict[str, Column]:
        return {
            "min_number": F.min(number),
            "max_number": F.max(number),
            "total": F.sum(number),
        }

    return _aggregate_and_unpivot(df, columns, by, build_aggregates)


def _build_column_aggregates(field: StructField) -> Column:
    """Build a struct of one column's aggregates, with min/max in the column's original type."""
    value = F.col(quote_name(field.name))
    null_binary = F.lit(None).cast("binary")
    if isinstance(field.dataType, StringType):
        value = F.collate(value, "UTF8_BINARY")
    min_max_input = value if has_sort_key(field.dataType) else null_binary
    length_input = (
        value if isinstance(field.dataType, (StringType, BinaryType)) else null_binary
    )
    # Hashing lets the sketch count any type, as well as empty strings, which it otherwise skips.
    hashed = F.xxhash64(
        value if has_sort_key(field.dataType) else F.to_json(F.struct(value))
    )
    return F.struct(
        F.count_if(value.isNull()).alias("null_count"),
        F.sum(F.length(length_input)).alias("total_length"),
        F.max(F.length(length_input)).cast("bigint").alias("max_length"),
        F.hll_sketch_agg(F.when(value.isNotNull(), hashed), SKETCH_BITS).alias(
            "sketch"
        ),
        F.min(min_max_input).alias("min"),
        F.max(min_max_input).alias("max"),
    )


def _build_stats_struct(field: StructField, aggregates: Column) -> Column:
    key_type = field.dataType if has_sort_key(field.dataType) else BinaryType()
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.col("_rows").alias("row_count"),
        *(
            aggregates[name].alias(name)
            for name in ("null_count", "total_length", "max_length")
        ),
        aggregates["sketch"].alias("sketch"),
        *(
            encode_sort_key(aggregates[stat], key_type).alias(f"{stat}_key")
            for stat in ("min", "max")
        ),
    )


def compute_mergeable_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute bounded-size statistics per partition that ``merge_stats`` can combine.

    Each column is aggregated in its original type, and only its min and max are encoded as sort
    keys, so all types share one output schema. Arrays, maps and structs have no min or max.
    """
    require_columns(columns, df.columns)
    fields = {f"_figures_{i}": df.schema[name] for i, name in enumerate(columns)}
    wide_df = df.groupBy(*by).agg(
        F.count("*").alias("_rows"),
        *(_build_column_aggregates(fields[name]).alias(name) for name in fields),
    )
    structs = F.array(
        *(_build_stats_struct(field, F.col(name)) for name, field in fields.items())
    )
    return wide_df.select(*by, structs.alias("_rows")).select(*by, F.inline("_rows"))


def merge_stats(
    stats: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge ``compute_mergeable_stats`` rows per column; only the distinct count is approximate."""
    non_null_count = F.sum("row_count") - F.sum("null_count")
    merged = (
        stats.filter(F.col("column_name").isin(list(columns)))
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
            F.try_divide(F.sum("total_length"), non_null_count).alias("avg_length"),
            F.max("max_length").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    if by:
        return merged
    return _fill_missing_column_stats(
        merged, columns, "partition_count", "distinct_estimate"
    )


def with_typed_min_max(stats: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Decode sort keys into a pair such as ``min_date, max_date`` per type family in ``types``.

    Each row holds its exact min/max in the pair for its column's type; other pairs are null. No
    single type fits all decimals, so differing decimal types each get their own pair, with names
    such as ``min_decimal_18_2``.
    """
    min_max_cols = {}
    for family, (source_types, common_type) in _MIN_MAX_TYPES.items():
        target_types = {
            name: common_type or dtype
            for name, dtype in types.items()
            if isinstance(dtype, source_types)
        }
        for data_type in (distinct_types := dict.fromkeys(target_types.values())):
            type_suffix = "_".join(re.findall(r"\w+", data_type.simpleString()))
            has_type = F.col("column_name").isin(
                [name for name in target_types if target_types[name] == data_type]
            )
            for stat in ("min", "max"):
                decoded = F.when(
                    has_type, decode_sort_key(F.col(f"{stat}_key"), data_type)
                )
                min_max_cols[
                    f"{stat}_{family if len(distinct_types) == 1 else type_suffix}"
                ] = decoded
    return stats.withColumns(min_max_cols).drop("min_key", "max_key")


def estimate_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``pct, n, estimate`` for integer columns; each estimate is one of ``n`` non-null values."""
    sketches_df = _aggregate_and_unpivot(
        df,
        columns,
        by,
        lambda number, _: {
            "sketch": F.kll_sketch_agg_bigint(number, _QUANTILE_SKETCH_SIZE)
        },
    ).withColumn("n", F.col("row_count") - F.col("null_count"))
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.kll_sketch_get_quantile_bigint(
        F.when(F.col("n") > 0, F.col("sketch")), ranks
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return sketches_df.select(
        "*", F.explode(by_percentile).alias("pct", "estimate")
    ).select(*by, "column_name", "pct", "n", "estimate")
