"""Plans that bucket tables or compute their statistics once to speed up later queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.scratch import materialize, create_scratch_database
from logloom.session import cost_based_joins, get_task_count
from logloom.sources.tables import read_table
from logloom.sources.warehouse import BucketSpec, CatalogTable

# Join keys and filter columns for each table.
PLANNED_COLUMNS = {
    "lineitem": ("l_orderkey",),
    "orders": ("o_orderkey", "o_custkey"),
    "customer": ("c_custkey", "c_mktsegment"),
}


def bucketed_order_totals(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket orders and line items by order key, then join and aggregate without a shuffle."""
    database, num_buckets = database or create_scratch_database(
        spark
    ), buckets or get_task_count(spark)
    orders, line_items = (
        CatalogTable.create(
            read_table(spark, data_dir, name),
            f"{database}.{name}",
            buckets=BucketSpec(num_buckets, [key]),
        )
        for name, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey"))
    )
    return (
        orders.join_by_buckets(line_items, "left")
        .groupBy("o_orderkey", "o_custkey")
        .agg(
            F.count("l_orderkey").alias("line_count"),
            F.sum("l_quantity").alias("quantity"),
        )
    )


def bucketed_client_requests(
    spark: SparkSession, data_dir: str, name: str | None = None, clients: int = 3
) -> DataFrame:
    """Bucket requests by client IP and read only those of the top clients by request count."""
    table = CatalogTable.create(
        read_table(spark, data_dir, "access_records"),
        name or f"{create_scratch_database(spark)}.requests",
        buckets=BucketSpec(
            get_task_count(spark), by=["remote_ip"], sorted_by=["remote_ip", "ts"]
        ),
    )
    request_counts = (
        table.read().dropna(subset="remote_ip").groupBy("remote_ip").count()
    )
    top_clients = request_counts.orderBy(F.desc("count"), "remote_ip").take(clients)
    requests = table.scan_by_bucket_key(*(client.remote_ip for client in top_clients))
    return requests.select("remote_ip", "record_id", "url", "status")


def planned_segment_volume(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    segment: str = "BUILDING",
) -> DataFrame:
    """Aggregate order volume per customer in a market segment, with cost-based join reordering."""
    database = database or create_scratch_database(spark)
    tables = {}
    for name, columns in PLANNED_COLUMNS.items():
        tables[name] = CatalogTable.create(
            read_table(spark, data_dir, name), f"{database}.{name}"
        )
        tables[name].analyze(columns)
    with cost_based_joins(spark):
        line_items, orders, customers = (table.read() for table in tables.values())
        return materialize(
            line_items.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(customers, F.col("o_custkey") == F.col("c_custkey"))
            .filter(F.col("c_mktsegment") == segment)
            .groupBy("c_custkey")
            .agg(
                F.count("*").alias("line_count"), F.sum("l_quantity").alias("quantity")
            )
        )
