"""DuckDB reference queries that reproduce the ``warehouse`` results from the same tables."""

REQUESTS = """
SELECT * REPLACE (nullif(protocol, '') AS protocol), make_timestamp(epoch_us(ts))::DATE AS day
FROM access_records
"""

PARTITION_TOTALS = f"""
SELECT day, protocol, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       sum(bytes_sent)::BIGINT AS bytes_sent
FROM ({REQUESTS}) GROUP BY ALL
"""

FIRST_ORDER_COLUMN = "SELECT #1 AS first_value FROM orders"

ROWS_BY_SPEC = " UNION ALL ".join(
    f"""
    SELECT '{spec_name}' AS spec_name, record_id, day, protocol, status, bytes_sent
    FROM ({REQUESTS}) WHERE {condition}
    """
    for spec_name, condition in {
        "full": "day = '2024-01-09' AND protocol = 'http'",
        "leading": "day = '2024-01-03'",
        "wildcard": "protocol = 'ftp'",
    }.items()
)

FILTERED_TOTALS = f"""
SELECT day, protocol, status, count(*) AS row_count, sum(bytes_sent)::BIGINT AS bytes_sent
FROM ({REQUESTS})
WHERE (day BETWEEN '2024-01-04' AND '2024-01-10' AND protocol LIKE 'http%') OR day IS NULL
GROUP BY ALL
"""

REMAINING_PARTITIONS = f"""
SELECT day, protocol, count(*) AS row_count, sum(bytes_sent)::BIGINT AS bytes_sent
FROM ({REQUESTS}) WHERE (day < '2024-01-05' OR protocol = 'ftp') IS NOT TRUE GROUP BY ALL
"""

LOWER_CASE_TEXTS = """
SELECT record_id, lower(remote_user) AS user_lower, lower(request_line) AS request_lower
FROM access_records
"""

RENAMED_PARTITIONS = f"""
WITH stored AS (
    SELECT day, protocol, count(*) AS row_count, sum(bytes_sent)::BIGINT AS bytes_sent,
           CASE WHEN protocol = 'ftp' THEN 'sftp' WHEN protocol = 'HTTP' THEN 'http'
                WHEN protocol IS NULL THEN 'unknown' END AS wanted
    FROM ({REQUESTS}) GROUP BY day, protocol),
decided AS (
    SELECT own.*, CASE WHEN own.wanted IS NULL THEN 'kept' WHEN rival.protocol IS NULL
                       THEN 'renamed' ELSE 'refused' END AS change_kind
    FROM stored own LEFT JOIN stored rival
    ON rival.day IS NOT DISTINCT FROM own.day AND rival.protocol = own.wanted)
SELECT day, if(change_kind = 'renamed', wanted, decided.protocol) AS protocol,
       decided.protocol AS old_protocol, change_kind, row_count, bytes_sent
FROM decided
"""
