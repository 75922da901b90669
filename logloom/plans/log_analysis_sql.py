"""DuckDB reference queries for the ``log_analysis`` plans, run on the same tables."""

from itertools import combinations

_RANGES = {
    "status": (200, 206),
    "port": (20, 5000),
    "duration_ms": (10, 30000),
    "pid": (1000, 65535),
    "response_bytes": (0, 65535),
}
_DOMAIN_PREDICATES = {
    **{field: f"BETWEEN {low} AND {high}" for field, (low, high) in _RANGES.items()},
    "bytes_received": "BETWEEN 0 AND 65535",
    "bytes_sent": "BETWEEN 0 AND 65535",
    "keepalives": "BETWEEN 0 AND 10000",
    "first_status": "BETWEEN 400 AND 417",
    "serve_time": "BETWEEN 0 AND 600",
    "cookie": "SIMILAR TO '[A-Z]{1,15}'",
    "local_ip": r"SIMILAR TO '192\.168(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){2}'",
    "protocol": "IN ('http', 'https', 'ftp')",
    "request_method": "IN ('OPTIONS', 'GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'TRACE', 'CONNECT')",
    "connection_status": "IN ('X', '+', '-')",
}

DOMAIN_AUDIT = " UNION ALL ".join(f"""
    SELECT '{field}' AS field_name, count(*) - count({field}) AS null_count,
           count(*) FILTER ({field} {predicate}) AS inside_count,
           count(*) FILTER (NOT ({field} {predicate})) AS outside_count
    FROM access_records
    """ for field, predicate in _DOMAIN_PREDICATES.items())

UNIFORMITY = " UNION ALL ".join(f"""
    SELECT '{field}' AS field_name, count(*) AS value_count, sum(observed)::BIGINT AS n,
           count(*) FILTER (observed > 0) AS values_seen,
           sum((observed - expected) ** 2 / nullif(expected, 0)) AS chi_square
    FROM (SELECT count({field}) AS observed, avg(count({field})) OVER () AS expected
          FROM generate_series({low}, {high}) possible(number)
          LEFT JOIN access_records ON {field} = number GROUP BY number)
    """ for field, (low, high) in _RANGES.items())

INDEPENDENCE = " UNION ALL ".join(
    f"""
    (WITH cells AS (SELECT {a} AS a, {b} AS b, count(*) AS observed FROM access_records
                    WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL),
     grid AS (SELECT a, b, a_count * b_count / (SELECT sum(observed) FROM cells) AS expected
              FROM (SELECT a, sum(observed) AS a_count FROM cells GROUP BY a),
                   (SELECT b, sum(observed) AS b_count FROM cells GROUP BY b))
     SELECT '{a}' AS field_a, '{b}' AS field_b, coalesce(sum(observed), 0)::BIGINT AS n,
            count(DISTINCT a) AS levels_a, count(DISTINCT b) AS levels_b,
            CASE WHEN least(levels_a, levels_b) > 1
                 THEN sum((coalesce(observed, 0) - expected) ** 2 / expected) END AS chi_square,
            sqrt(chi_square / n / (least(levels_a, levels_b) - 1)) AS cramers_v
     FROM grid LEFT JOIN cells USING (a, b))
    """
    for a, b in combinations(
        (
            "connection_status",
            "protocol",
            "request_method",
            "server_name",
            "status",
            "url",
        ),
        2,
    )
)

BYTES_BY_CLIENT = """
SELECT remote_ip, count(*) AS row_count, sum(bytes_sent)::BIGINT AS total
FROM access_records GROUP BY remote_ip
"""

_TIMESTAMPED_RECORDS = """
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM access_records
WHERE ts IS NOT NULL
"""

TRAFFIC_ROLLUP = f"""
SELECT CASE grouping(server_name, hour_start) WHEN 0 THEN 'hour' WHEN 1 THEN 'server' ELSE 'all' END
           AS grain,
       server_name, hour_start, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 599) AS errors, count(DISTINCT remote_ip) AS clients,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM ({_TIMESTAMPED_RECORDS}))
GROUP BY ROLLUP (server_name, hour_start)
"""

SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY remote_ip ORDER BY ts, record_id))
                  > 1800000000 AS after_gap
    FROM ({_TIMESTAMPED_RECORDS}) WHERE remote_ip IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY remote_ip ORDER BY ts, record_id)
                  AS session_no
    FROM gaps)
SELECT remote_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       first(url ORDER BY ts, record_id) AS entry_url,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM numbered GROUP BY remote_ip, session_no
"""

FREQUENT_URL_SETS = f"""
WITH RECURSIVE visits AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cookie, ts::DATE) AS basket, url
    FROM ({_TIMESTAMPED_RECORDS}) WHERE cookie <> '' AND url IS NOT NULL),
needed AS (SELECT greatest(3, max(basket) / 500) FROM visits),
holdings AS (
    SELECT basket, [url] AS urls FROM visits
    QUALIFY count(*) OVER (PARTITION BY url) >= (FROM needed)
    UNION ALL
    SELECT basket, list_append(urls, url) FROM holdings JOIN visits USING (basket)
    WHERE url > urls[-1] QUALIFY count(*) OVER (PARTITION BY urls, url) >= (FROM needed))
SELECT urls, len(urls)::INTEGER AS set_size, count(*) AS support FROM holdings GROUP BY urls
"""

VISITOR_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT cookie, nullif(remote_user, '') AS user_name FROM access_records
    WHERE cookie <> ''),
reachable AS (
    SELECT cookie AS origin, cookie FROM links
    UNION
    SELECT origin, onward.cookie
    FROM reachable JOIN links USING (cookie) JOIN links onward USING (user_name))
SELECT origin AS cookie, min(links.cookie) AS group_cookie,
       count(DISTINCT links.cookie) AS cookie_count, count(DISTINCT user_name) AS user_count
FROM reachable JOIN links USING (cookie) GROUP BY origin
"""
