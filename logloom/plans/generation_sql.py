"""DuckDB reference query for the only ``generation`` plan that involves no random sampling."""


def _parse_bound_sql(bound: str) -> str:
    octets = f"try_cast(string_split({bound}, '.') AS BIGINT[])"
    return rf"""
    CASE WHEN kind = 'integer' AND regexp_full_match({bound}, '-?[0-9]{{1,18}}')
         THEN {bound}::BIGINT
         WHEN kind = 'ipv4' AND regexp_full_match({bound}, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
              AND list_max({octets}) <= 255
         THEN list_reduce({octets}, lambda number, octet: number * 256 + octet) END
    """


RANGE_VALUES = f"""
WITH ranges AS (
    SELECT *, {_parse_bound_sql("lower_bound")} AS low, {_parse_bound_sql("upper_bound")} AS high
    FROM value_domains WHERE kind IN ('integer', 'ipv4')),
answers AS (
    SELECT request_id, kind,
           CASE WHEN low <= high AND stride >= 1 THEN (high - low) // stride + 1 END AS value_count,
           CASE WHEN value_index >= 0 AND value_index < value_count
                THEN low + value_index * stride END AS number
    FROM domain_requests JOIN ranges USING (domain_id))
SELECT request_id,
       CASE WHEN value_count IS NULL THEN 'invalid' WHEN number IS NULL THEN 'out_of_range'
            ELSE 'ok' END AS outcome,
       value_count,
       if(kind = 'integer', number::VARCHAR,
          (number >> 24) || '.' || (number >> 16) % 256 || '.' || (number >> 8) % 256 || '.'
              || number % 256) AS value_text
FROM answers
"""
