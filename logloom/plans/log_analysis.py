"""Plans that analyze access log traffic and compare it with uniformly generated data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.domains import Domain
from logloom.functions.log_fields import FIELD_DOMAINS
from logloom.operators import log_quality, traffic
from logloom.operators.word_counts import sum_by_key
from logloom.sources.tables import read_table

UNIFORM_FIELDS = ("status", "port", "duration_ms", "pid", "response_bytes")
AUDITED_FIELDS = (
    *UNIFORM_FIELDS,
    "bytes_received",
    "bytes_sent",
    "keepalives",
    "first_status",
    "serve_time",
    "cookie",
    "local_ip",
    "protocol",
    "request_method",
    "connection_status",
)
PAIRED_FIELDS = (
    "connection_status",
    "protocol",
    "request_method",
    "server_name",
    "status",
    "url",
)


def _records(spark: SparkSession, data_dir: str, *, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "access_records", spread=spread)


def _domains(fields: Iterable[str]) -> dict[str, Domain]:
    return {field: FIELD_DOMAINS[field] for field in fields}


def log_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's values inside and outside the domain used for synthetic logs."""
    return log_quality.audit_domains(
        _records(spark, data_dir, spread=True), _domains(AUDITED_FIELDS)
    )


def field_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each numeric field deviates from a uniform distribution over its domain."""
    return log_quality.measure_uniformity(
        _records(spark, data_dir), _domains(UNIFORM_FIELDS)
    )


def field_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise association between categorical fields, which independent sampling loses."""
    return log_quality.measure_independence(
        _records(spark, data_dir, spread=True), PAIRED_FIELDS
    )


def bytes_sent_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total bytes sent for each client IP."""
    return sum_by_key(_records(spark, data_dir), "remote_ip", "bytes_sent")


def log_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, errors, clients and bytes by server and hour, including totals."""
    return traffic.roll_up_traffic(_records(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity timeout."""
    return traffic.sessionize_requests(_records(spark, data_dir))


def frequent_url_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of URLs requested by the same visitor on the same day."""
    return traffic.find_frequent_url_sets(_records(spark, data_dir))


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cookies into visitors, as connected components linked by shared user names."""
    return traffic.find_visitor_groups(_records(spark, data_dir))
