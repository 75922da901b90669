"""Tests for how bucketing and planner statistics affect table scans and joins."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from logloom.plans.layouts import bucketed_order_totals
from logloom.scratch import create_scratch_database
from logloom.session import cost_based_joins, session_setting
from logloom.sources.warehouse import BucketSpec, CatalogTable
from tests.support import assert_same_rows, get_physical_plan


def create(spark, size: int, *columns: str, **layout) -> CatalogTable:
    df = spark.range(size, numPartitions=8).selectExpr(*columns)
    return CatalogTable.create(df, f"{create_scratch_database(spark)}.t", **layout)


def count_files_per_bucket(table: CatalogTable) -> Counter:
    paths = table.read().inputFiles()
    return Counter(re.sub(r"part-.*_(\d+)\.c\d+.*", r"\1", path) for path in paths)


def test_each_write_adds_one_file_per_bucket(spark, no_broadcast):
    layout = {"partition_by": ["day"], "buckets": BucketSpec(4, ["id"])}
    table = create(spark, 2000, "id", "id % 2 AS day", **layout)
    assert list(count_files_per_bucket(table).values()) == [1] * 8
    CatalogTable(spark, table.name).append(
        spark.range(2000).selectExpr("id % 2 AS day", "id")
    )
    assert list(count_files_per_bucket(table).values()) == [2] * 8


def test_skewed_bucket_is_written_by_multiple_tasks(spark):
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    ):
        table = create(
            spark,
            90_000,
            "id",
            "id * sign(id % 3) key",
            buckets=BucketSpec(16, ["key"]),
        )
    assert max(count_files_per_bucket(table).values()) > 1
    assert table.scan_by_bucket_key(0).count() == 30_000


def test_scan_by_bucket_key_prunes_other_buckets(spark):
    table = create(
        spark, 1000, "int(id) AS key", buckets=BucketSpec(8, ["key"], sorted_by=["key"])
    )
    assert table.buckets == BucketSpec(8, ["key"], ["key"])
    assert_same_rows(table.scan_by_bucket_key(77, 78, 5000), [(77,), (78,)])
    assert_same_rows(table.scan_by_bucket_key(), [])
    bucket_file = (
        table.read().filter("key = 77").select("_metadata.file_name").first()[0]
    )
    for uri in table.read().inputFiles():
        if not uri.endswith(bucket_file):
            Path(urlparse(uri).path).write_text("damaged for the test")
    assert_same_rows(table.scan_by_bucket_key("77"), [(77,)])


def test_tables_with_matching_buckets_join_without_shuffle(spark):
    left = create(spark, 6, "id", "'left' AS a", buckets=BucketSpec(4, ["id"]))
    right = create(
        spark,
        4,
        "nullif(id * 2, 0) AS id",
        "'right' AS b",
        buckets=BucketSpec(4, ["id"]),
    )
    joined_df = left.join_by_buckets(right)
    assert "Exchange" not in get_physical_plan(joined_df.groupBy("id").count())
    assert_same_rows(joined_df, [(2, "left", "right"), (4, "left", "right")])
    incompatible_layouts = (
        ("id", BucketSpec(8, ["id"])),
        ("int(id) AS id", BucketSpec(4, ["id"])),
        ("id", None),
    )
    for key_expr, buckets in incompatible_layouts:
        with pytest.raises(ValueError, match="do not line up"):
            left.join_by_buckets(create(spark, 1, key_expr, buckets=buckets))


def test_bucketed_orders_join_line_items_without_shuffle(spark, data_dir):
    plan = get_physical_plan(bucketed_order_totals(spark, data_dir))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_planner_stats_cover_analyzed_columns_and_are_invalidated_on_append(spark):
    table = create(spark, 10, "nullif(id % 4, 0) AS a", "id AS b")
    table.analyze(["a"])
    assert_same_rows(
        table.planner_statistics(), [("a", 3, 3, "1", "3"), ("b", *[None] * 4)]
    )
    table.append(spark.sql("SELECT 9 AS a, 9 AS b"))
    assert_same_rows(
        table.planner_statistics(), [("a", *[None] * 4), ("b", *[None] * 4)]
    )


def test_cost_based_reordering_runs_selective_join_first(spark):
    line_items = create(spark, 20_000, "id % 5000 AS order_key", "id AS line_mark")
    orders = create(spark, 5000, "id AS order_key", "id % 500 AS customer_key")
    customers = create(spark, 500, "id AS customer_key", "id % 100 AS segment")

    def get_join_keys_outermost_first() -> list[str]:
        with cost_based_joins(spark):
            segment_df = customers.read().filter("segment = 7")
            joined_df = (
                line_items.read()
                .join(orders.read(), "order_key")
                .join(segment_df, "customer_key")
            )
            plan = get_physical_plan(joined_df)
            assert "Broadcast" not in plan and joined_df.count() == 200
        return re.findall(r"Join \[(\w+)#", plan)

    assert get_join_keys_outermost_first() == ["customer_key", "order_key"]
    for table in (line_items, orders, customers):
        table.analyze()
    assert get_join_keys_outermost_first() == ["order_key", "customer_key"]
    assert spark.conf.get("spark.sql.cbo.enabled") == "false"
