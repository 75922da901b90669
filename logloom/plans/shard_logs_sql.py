"""DuckDB reference queries that reproduce the ``shard_logs`` results from the same tables."""

KEY_TIME = r"""
CASE WHEN regexp_full_match(log_key, '\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\]')
     THEN try_cast(log_key[2:20] AS TIMESTAMP) END
"""


def build_round_trip_sql(source_sql: str, *group_cols: str) -> str:
    """Build SQL that counts each distinct line after a text round trip of key/value records."""
    group_cols_sql = "".join(f"{column}, " for column in group_cols)
    return rf"""
    SELECT {group_cols_sql} line, count(*) AS copies
    FROM (SELECT *, unnest(regexp_extract_all(concat_ws(chr(9), log_key, log_value) || chr(10),
                                              '([^\r\n]*)(\r\n|\r|\n)', 1)) AS line
          FROM ({source_sql}) WHERE log_key IS NOT NULL OR log_value IS NOT NULL)
    GROUP BY ALL
    """


TEXT_LINES = build_round_trip_sql("FROM shard_records")

ROUTED_LINES = build_round_trip_sql(
    r"""
    SELECT *, CASE WHEN regexp_full_match(log_key, '\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]')
                   THEN log_key[2:11] ELSE 'other' END AS route
    FROM shard_records
    """,
    "route",
)

COMPRESSED_LINES = build_round_trip_sql(
    "SELECT *, unnest(['.gz', '.bz2']) AS extension FROM shard_records", "extension"
)

ARCHIVED_LINES = r"""
SELECT day || '.log.lz4' AS file_name, generate_subscripts(lines, 1) - 1 AS line_no,
       unnest(lines) AS line
FROM (SELECT CASE WHEN regexp_full_match(log_key, '\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]')
                  THEN log_key[2:11] ELSE 'other' END AS day,
             regexp_extract_all(
                 string_agg(concat_ws(chr(9), log_key, log_value) || chr(10), ''
                            ORDER BY log_key NULLS FIRST, log_value NULLS FIRST),
                 '([^\r\n]*)(\r\n|\r|\n)', 1) AS lines
      FROM shard_records WHERE log_key IS NOT NULL OR log_value IS NOT NULL GROUP BY day)
"""

CLOCK_AUDIT = f"""
SELECT shard_id, count(*) AS row_count, count(*) - count(DISTINCT seq) AS repeated_seqs,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing_seqs,
       count(*) - count(ts) AS bad_keys, count(DISTINCT epoch(ts)::HUGEINT - seq) AS clock_origins,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, {KEY_TIME} AS ts FROM shard_records) GROUP BY shard_id
"""

RESTAMPED_RECORDS = """
SELECT shard_id, tick, seq, TIMESTAMP '2024-01-01' + to_seconds(tick) AS ts,
       strftime(ts, '[%Y-%m-%d %H:%M:%S]') AS log_key, log_value
FROM (SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY seq, log_value NULLS FIRST) - 1
                    AS tick
      FROM shard_records)
"""

PARSED_RECORDS = rf"""
WITH matched AS (
    SELECT shard_id, seq, {KEY_TIME} AS key_time, regexp_extract(
        log_value,
        '^([^ "]+) "([^"]*)" "([^"]*)" "([^"]*)" (\d{{3}}) (?:(\d{{1,18}})Bytes|-) '
            || '(\d{{1,18}})ms ([^ "]+)$',
        ['host', 'user', 'method', 'request', 'status', 'bytes', 'duration', 'server']) AS parts
    FROM shard_records),
checked AS (
    SELECT *, CASE WHEN key_time IS NULL THEN 'bad_key' WHEN parts.host <> '' THEN 'ok'
                   ELSE 'bad_value' END AS outcome,
           CASE WHEN outcome = 'ok' THEN parts END AS good
    FROM matched)
SELECT shard_id, seq, outcome, CASE WHEN outcome = 'ok' THEN key_time END AS ts,
       good.host AS remote_host, nullif(good.user, '-') AS remote_user,
       good.method AS request_method, good.request AS request_line, good.status::INTEGER AS status,
       ('0' || good.bytes)::BIGINT AS response_bytes, good.duration::BIGINT AS duration_ms,
       good.server AS server_name
FROM checked
"""

FRAMED_RECORDS = """
SELECT row_number() OVER (ORDER BY record) - 1 AS record_no, record
FROM (SELECT concat_ws(chr(9), log_key, log_value) AS record FROM shard_records
      WHERE log_key IS NOT NULL OR log_value IS NOT NULL)
"""
