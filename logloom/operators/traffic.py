"""Traffic analytics over log records: rollups, sessions, frequent URL sets and visitor groups."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.clock import HOUR, MINUTE, period_start, utc_day
from logloom.operators.components import connected_components
from logloom.operators.joins import LookupTable
from logloom.scratch import checkpoint, materialize
from logloom.session import get_task_count

SESSION_GAP_SECONDS = 30 * MINUTE


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and ``columns``, dropping duplicates caused by redelivery."""
    return records.select("record_id", *columns).distinct()


def aggregate_requests(
    requests: DataFrame, *by: str, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """Compute ``row_count``, any ``extra`` aggregates and total ``bytes_sent`` per group."""
    return requests.groupBy(*by).agg(
        F.count("*").alias("row_count"), *extra, F.sum("bytes_sent").alias("bytes_sent")
    )


def roll_up_traffic(records: DataFrame) -> DataFrame:
    """Aggregate requests, errors, clients and bytes by server and hour, by server, and overall."""
    timestamped = records.filter(F.isnotnull("ts"))
    per_client = (
        deduplicate_records(
            timestamped, "server_name", "ts", "remote_ip", "status", "bytes_sent"
        )
        .groupBy(
            "server_name",
            period_start(F.col("ts"), HOUR).alias("hour_start"),
            "remote_ip",
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status").between(400, 599)).alias("errors"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
    )
    requests, errors, bytes_sent = (
        F.zeroifnull(F.sum(measure)).alias(measure)
        for measure in ("requests", "errors", "bytes_sent")
    )
    clients = F.count_distinct("remote_ip").alias("clients")
    hourly, by_server, overall = (
        per_client.groupBy(*keys)
        .agg(requests, errors, clients, bytes_sent)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in (
            ("hour", ["server_name", "hour_start"]),
            ("server", ["server_name"]),
            ("all", []),
        )
    )
    totals = by_server.unionByName(overall, allowMissingColumns=True)
    return hourly.unionByName(totals, allowMissingColumns=True)


def sessionize_requests(
    records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each client's requests into sessions at inactivity gaps longer than ``gap_seconds``.

    Requests in the same ``gap_seconds`` period always share a session, so they are pre-aggregated.
    The window then processes one row per client and period, which limits skew from busy gateways.
    """
    valid_records = records.dropna(subset=["remote_ip", "ts"])
    periods = (
        deduplicate_records(valid_records, "remote_ip", "ts", "url", "bytes_sent")
        .groupBy("remote_ip", period_start(F.col("ts"), gap_seconds).alias("period"))
        .agg(
            F.min(F.struct("ts", "record_id", "url")).alias("first"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("requests"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
    )
    client_window = Window.partitionBy("remote_ip").orderBy("period")
    idle_micros = F.unix_micros("first.ts") - F.unix_micros(
        F.lag("last_ts").over(client_window)
    )
    return (
        periods.withColumn("after_gap", idle_micros > gap_seconds * 1_000_000)
        .withColumn("session_no", F.count_if("after_gap").over(client_window))
        .groupBy("remote_ip", "session_no")
        .agg(
            F.min("first.ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.min("first")["url"].alias("entry_url"),
            F.zeroifnull(F.sum("bytes_sent")).alias("bytes_sent"),
        )
        .drop("session_no")
    )


def find_frequent_url_sets(
    records: DataFrame, min_baskets: int = 3, one_in: int = 500
) -> DataFrame:
    """Mine frequent URL itemsets with FP-Growth and return ``urls, set_size, support``.

    A basket holds the distinct URLs for one cookie and day. An itemset is frequent if it occurs in
    at least ``min_baskets`` baskets and at least ``1 / one_in`` of all baskets. Infrequent URLs are
    filtered out first, which caps even a crawler's basket at ``one_in`` times the average size.
    """
    visits = checkpoint(
        records.filter(F.col("cookie") != "")
        .select("cookie", utc_day(F.col("ts")).alias("day"), "url")
        .dropna()
        .distinct()
    )
    basket_count = visits.select("cookie", "day").distinct().count()
    min_count = max(min_baskets, -(-basket_count // one_in))
    frequent_urls = checkpoint(
        visits.groupBy("url").count().filter(F.col("count") >= min_count)
    )
    baskets = checkpoint(
        LookupTable(frequent_urls, ["url"])
        .attach(visits, "left_semi")
        .groupBy("cookie", "day")
        .agg(F.collect_list("url").alias("items"))
        .select("items")
    )
    # FPGrowth takes support as a fraction and rounds the resulting count up.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_task_count(records.sparkSession)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("urls"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("support"),
    )


def find_visitor_groups(records: DataFrame) -> DataFrame:
    """Group cookies into connected components, linked transitively by shared users.

    Returns each ``cookie`` with its group's minimum cookie, cookie count and user count.
    Each user is represented by their minimum cookie, so single-cookie users add no edges.
    """
    cookie_users = materialize(
        records.filter(F.col("cookie") != "")
        .select("cookie", F.nullif("remote_user", F.lit("")).alias("user"))
        .distinct()
    )
    anchors = checkpoint(
        cookie_users.dropna().groupBy("user").agg(F.min("cookie").alias("anchor"))
    )
    edges = materialize(
        LookupTable(anchors, ["user"]).attach(cookie_users).select("cookie", "anchor")
    )
    user_count = F.count_if(F.col("cookie") == F.col("anchor")).alias("users")
    components = connected_components(edges).withColumnRenamed("member", "cookie")
    cookies = checkpoint(
        edges.groupBy("cookie")
        .agg(user_count)
        .join(components, "cookie", "left")
        .withColumn("component", F.coalesce("component", "cookie"))
    )
    groups = cookies.groupBy("component").agg(
        F.min("cookie").alias("group_cookie"),
        F.count("*").alias("cookie_count"),
        F.sum("users").alias("user_count"),
    )
    return (
        LookupTable(checkpoint(groups), ["component"])
        .attach(cookies)
        .drop("component", "users")
    )
