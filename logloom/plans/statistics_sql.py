"""DuckDB reference queries that reproduce the exact ``statistics`` results from the same tables."""

from logloom.plans.warehouse_sql import REQUESTS


def _build_exact_stats_sql(source_sql: str, *group_cols: str) -> str:
    """Build SQL that computes exact statistics for every non-grouping column of ``source_sql``."""
    group_cols_sql = "".join(f"{column}, " for column in group_cols)
    value_cols_sql = (
        f"COLUMNS(* EXCLUDE ({', '.join(group_cols)}))" if group_cols else "COLUMNS(*)"
    )
    return f"""
    WITH tagged AS (SELECT {group_cols_sql} [{value_cols_sql}::VARCHAR, typeof({value_cols_sql})] AS "\\0" FROM ({source_sql})),
    cells AS (
        SELECT *, CASE WHEN cell[2] = 'VARCHAR' THEN cell[1] END AS text,
               CASE WHEN cell[2] LIKE 'TIMESTAMP%' THEN epoch_us(cell[1]::TIMESTAMPTZ)
                    WHEN cell[2] <> 'VARCHAR' THEN cell[1]::BIGINT END AS number
        FROM (UNPIVOT tagged ON {value_cols_sql} INTO NAME column_name VALUE cell))
    SELECT {group_cols_sql} column_name, count(*) AS row_count, count(*) - count(cell[1]) AS null_count,
           count(DISTINCT cell[1]) AS distinct_count, min(number) AS min_number,
           max(number) AS max_number, min(text) AS min_text, max(text) AS max_text,
           avg(length(text)) AS avg_length, max(length(text)) AS max_length
    FROM cells GROUP BY ALL
    """


TABLE_STATS = _build_exact_stats_sql("FROM access_records")

PARTITION_STATS = _build_exact_stats_sql(
    f"""
    SELECT day, protocol, remote_ip, url, remote_user, status, duration_ms, bytes_sent
    FROM ({REQUESTS})
    """,
    "day",
    "protocol",
)

# ``lineitem`` columns, grouped by the type suffix of their min/max output columns.
_LINEITEM_COLUMNS = {
    "number": ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"),
    "double": ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    "time": ("l_shipdate",),
    "text": ("l_returnflag", "l_linestatus"),
}


def _build_lineitem_min_max_sql(value_type: str, column: str) -> str:
    length_sql = f"length({column})" if value_type == "text" else "NULL::BIGINT"
    return f"""
    SELECT '{column}' AS column_name,
           count(DISTINCT (l_returnflag, l_linestatus)) AS partition_count,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           avg({length_sql}) AS avg_length, max({length_sql}) AS max_length,
           min({column}) AS min_{value_type}, max({column}) AS max_{value_type}
    FROM lineitem WHERE l_returnflag IN ('A', 'R')
    """


LINEITEM_MIN_MAX = " UNION ALL BY NAME ".join(
    _build_lineitem_min_max_sql(value_type, column)
    for value_type, columns in _LINEITEM_COLUMNS.items()
    for column in columns
)
