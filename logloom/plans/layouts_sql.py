"""DuckDB reference queries for the ``layouts`` plans, run on the same tables."""

ORDER_TOTALS = """
SELECT o_orderkey, o_custkey, count(l_orderkey) AS line_count, sum(l_quantity) AS quantity
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
"""

BUSIEST_CLIENTS_REQUESTS = """
SELECT remote_ip, record_id, url, status FROM access_records
WHERE remote_ip IN (SELECT remote_ip FROM access_records WHERE remote_ip IS NOT NULL
                    GROUP BY remote_ip ORDER BY count(*) DESC, remote_ip LIMIT 3)
"""

SEGMENT_VOLUME = """
SELECT c_custkey, count(*) AS line_count, sum(l_quantity) AS quantity
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
WHERE c_mktsegment = 'BUILDING' GROUP BY ALL
"""
