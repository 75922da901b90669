"""Tests for typed min/max statistics, including sort key encoding and merging in the store."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logloom.functions.sort_keys import decode_sort_key, encode_sort_key
from logloom.operators.statistics import (
    compute_column_stats,
    compute_mergeable_stats,
    with_typed_min_max,
)
from logloom.sources.statistics_store import StatisticsStore
from logloom.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, collect_rows

# Values in ascending order. 2024-03-10 02:30 falls in a DST gap in the session time zone.
SORTED_VALUES_BY_TYPE = {
    "tinyint": [-128, -1, 0, 9, 10, 127],
    "bigint": [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1],
    "boolean": [False, True],
    "float": [-math.inf, -1.5, 0.0, 2.0**-149, 9.25, 10.5],
    "double": [
        -math.inf,
        -1e300,
        -5e-324,
        -0.0,
        0.0,
        0.1,
        99992.36,
        100037.54,
        math.inf,
        math.nan,
    ],
    "decimal(38,0)": [
        Decimal(1 - 10**38),
        Decimal(-10),
        Decimal(-9),
        0,
        Decimal(10**38 - 1),
    ],
    "decimal(38,38)": [
        Decimal("-0." + "9" * 38),
        Decimal("-1e-38"),
        0,
        Decimal("1e-38"),
    ],
    "decimal(18,2)": [
        Decimal(text) for text in ("-1234.5", "-0.01", "9.99", "1000.00")
    ],
    "date": [date(1, 1, 1), date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 31)],
    "timestamp": [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2024)
    ],
    "timestamp_ntz": [datetime.min, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.max],
    "interval day to second": [
        timedelta(-400),
        timedelta(microseconds=-1),
        timedelta(hours=5),
    ],
    "string": ["", "\0", "B", "a", "a\0", "ｚ", "😀"],
    "binary": [b"", b"\0", b"\x7f", b"\x80", b"\xff\0"],
}


@pytest.fixture
def store(spark, tmp_path) -> StatisticsStore:
    return StatisticsStore(spark, str(tmp_path / "statistics"))


@pytest.mark.parametrize("type_name", SORTED_VALUES_BY_TYPE)
def test_sort_keys_preserve_order_and_round_trip(spark, type_name):
    data_type = DataType.fromDDL(type_name)
    values = pa.array(
        [*SORTED_VALUES_BY_TYPE[type_name], None], to_arrow_type(data_type)
    )
    values_df = spark.createDataFrame(pa.table({"value": values}), f"value {type_name}")
    keys_df = values_df.select(encode_sort_key(F.col("value"), data_type).alias("key"))
    keys, decoded = (
        keys_df.select("key", decode_sort_key(F.col("key"), data_type))
        .toArrow()
        .columns
    )
    *non_null_keys, null_key = keys.to_pylist()
    assert non_null_keys == sorted(set(non_null_keys)) and null_key is None
    assert list(map(str, decoded.cast(values.type))) == list(map(str, values))


def test_each_data_type_has_its_own_min_max_columns(spark):
    df = spark.range(8, 12).selectExpr(
        "id / 2 AS `half.way`",
        "cast(id AS decimal(38,0)) AS whole",
        "cast(id / 100 AS decimal(2,2)) AS fraction",
        "map(id % 2, 1) AS nested",
    )
    column_types = {field.name: field.dataType for field in df.schema}
    stats_df = with_typed_min_max(
        compute_mergeable_stats(df, df.columns), column_types
    ).select("column_name", "min_double", "max_decimal_38_0", "max_decimal_2_2")
    assert collect_rows(stats_df) == [
        ("half.way", 4.0, None, None),
        ("whole", None, 11, None),
        ("fraction", None, None, Decimal("0.11")),
        ("nested", None, None, None),
    ]


def test_exact_stats_do_not_compare_doubles_as_strings(spark):
    prices_df = create_literal_df(
        spark, zip([9.5, 10.5, 0.0, -0.0, None]), "price double"
    )
    assert_same_rows(
        compute_column_stats(prices_df, ["price"]), [("price", 5, 1, 3, *[None] * 6)]
    )


def test_merged_min_max_match_direct_aggregation_without_source_table(
    spark, data_dir, store, tmp_path
):
    type_suffixes = {
        "o_totalprice": "double",
        "price": "decimal",
        "day": "date",
        "o_orderdate": "time",
    }
    type_suffixes["o_orderpriority"] = "text"
    read_table(spark, data_dir, "orders").selectExpr(
        "*",
        "try_cast(-o_totalprice AS decimal(18,2)) AS price",
        "date(o_orderdate) AS day",
    ).write.partitionBy("o_orderstatus").parquet(str(tmp_path / "orders"))
    orders_df = spark.read.parquet(str(tmp_path / "orders"))
    predicate = "o_orderstatus <> 'P'"
    [expected_min_max] = collect_rows(
        orders_df.where(predicate).select(
            *(F.array(F.min(c), F.max(c)) for c in type_suffixes)
        )
    )
    store.refresh(orders_df, ["o_orderstatus"])
    (tmp_path / "orders").rename(tmp_path / "elsewhere")
    merged = {
        row["column_name"]: row
        for row in store.merged(where=predicate).toArrow().to_pylist()
    }
    assert expected_min_max == tuple(
        (merged[c][f"min_{suffix}"], merged[c][f"max_{suffix}"])
        for c, suffix in type_suffixes.items()
    )


def test_refresh_overwrites_only_selected_columns_and_partitions(spark, store):
    def make_df(*rows):
        return create_literal_df(spark, rows, "part int, a int, b int")

    store.refresh(make_df((1, 1, 1), (2, 2, 2), (3, 3, 3), (None, 4, 4)), ["part"])
    updated_df = make_df((1, 7, 7), (2, 8, 8), (None, 9, 9))
    store.refresh(updated_df, ["part"], ["a"], "part IS DISTINCT FROM 1")
    assert_same_rows(
        store.by_partition().select("column_name", "part", "max_number"),
        [("a", 1, 1), ("a", 2, 8), ("a", None, 9)]
        + [("b", 1, 1), ("b", 2, 2), ("b", 3, 3), ("b", None, 4)],
    )
    assert collect_rows(store.merged(["b"]).select("column_name", "max_number")) == [
        ("b", 4)
    ]


def test_empty_table_has_column_stats_and_rejects_unknown_columns(spark, store):
    empty_df = create_literal_df(spark, [], "price double")
    store.refresh(empty_df, [])
    assert collect_rows(
        store.merged().select("column_name", "row_count", "min_double")
    ) == [("price", 0, None)]
    with pytest.raises(ValueError, match="Unknown columns: cost"):
        store.merged(["cost"])
    with pytest.raises(ValueError, match="Unknown columns: cost"):
        store.refresh(empty_df, [], ["cost"])


def test_merge_rejects_stale_stats_after_column_type_change(spark, store):
    store.refresh(spark.sql("SELECT 1 AS part, 10 AS size"), ["part"])
    store.refresh(
        spark.sql("SELECT 2 AS part, 'ten' AS size"), ["part"], where="part = 2"
    )
    assert store.merged(where="part = 2").first().min_text == "ten"
    with pytest.raises(ValueError, match="earlier type of size"):
        store.merged()
