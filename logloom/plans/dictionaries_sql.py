"""DuckDB reference queries for the ``dictionaries`` plans, run on the same tables."""

_CATALOG_WORDS_JOIN = "dictionary_catalog JOIN dictionary_words USING (dict_id)"

DICTIONARY_SIZES = """
SELECT dict_name, count(word) AS word_count
FROM dictionary_catalog LEFT JOIN dictionary_words USING (dict_id) GROUP BY dict_name
"""

WORD_ORDINALS = f"""
SELECT dict_name, row_number() OVER (PARTITION BY dict_name ORDER BY word) - 1 AS ordinal, word,
       count(*) OVER (PARTITION BY dict_name) AS value_count
FROM {_CATALOG_WORDS_JOIN} WHERE length(word) <= 200
"""

WORD_NEIGHBORS = f"""
SELECT dict_name, row_number() OVER sorted - 1 AS ordinal, word,
       lag(word) OVER sorted AS prev_word, lead(word) OVER sorted AS next_word
FROM {_CATALOG_WORDS_JOIN} WHERE length(word) <= 20
WINDOW sorted AS (PARTITION BY dict_name ORDER BY lower(word), word)
"""

SQL_LITERALS = f"""
SELECT dict_name, word, count(*) AS copies, replace(word, chr(39), repeat(chr(39), 2)) AS escaped,
       CASE WHEN vtype = 'Integer' AND regexp_full_match(word, '[+-]?[0-9]{{1,18}}')
            THEN word::BIGINT END AS int_value
FROM {_CATALOG_WORDS_JOIN} WHERE length(word) <= 20 GROUP BY dict_name, vtype, word
"""

_DOMAINS = """
SELECT *, if(case_sensitive, lower_bound, lower(lower_bound)) AS low,
       if(case_sensitive, upper_bound, lower(upper_bound)) AS high,
       dict_id IS NOT NULL AND stride >= 1 AND coalesce(low <= high, true) AS valid
FROM value_domains LEFT JOIN dictionary_catalog USING (dict_name) WHERE kind = 'dictionary'
"""

SLICE_WORDS = f"""
SELECT domain_id, place // stride AS value_index, word
FROM (SELECT domain_id, stride, word, if(case_sensitive, word, lower(word)) AS sort_key,
             row_number() OVER (PARTITION BY domain_id ORDER BY sort_key, word) - 1 AS place
      FROM ({_DOMAINS}) JOIN dictionary_words USING (dict_id)
      WHERE valid AND length(word) <= max_length
        AND (low IS NULL OR sort_key >= low) AND (high IS NULL OR sort_key <= high))
WHERE place % stride = 0
"""

SLICE_PREVIEWS = f"""
SELECT domain_id, valid, CASE WHEN valid THEN count(word) END AS value_count,
       CASE WHEN valid THEN coalesce(list(word ORDER BY value_index) FILTER (value_index < 10), [])
       END AS first_values
FROM ({_DOMAINS}) LEFT JOIN ({SLICE_WORDS}) USING (domain_id) GROUP BY domain_id, valid
"""

WORD_LOOKUPS = f"""
SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN word IS NULL THEN 'out_of_range' ELSE 'ok' END
           AS outcome,
       word
FROM domain_requests JOIN ({_DOMAINS}) USING (domain_id)
LEFT JOIN ({SLICE_WORDS}) USING (domain_id, value_index)
"""

EXPORTED_ENTRIES = r"""
SELECT dict_name, code, tag, vtype, case_flag, count(word) AS num_values,
       min(nullif(word, '')) AS min_value, max(nullif(word, '')) AS max_value
FROM dictionary_catalog
LEFT JOIN (FROM dictionary_words WHERE NOT regexp_matches(word, '[\r\n]')) USING (dict_id)
GROUP BY ALL
"""

NAME_RANGE_POSITIONS = f"""
SELECT 'last_name' AS range_name, place // 3 AS ordinal, word
FROM (SELECT word, row_number() OVER (ORDER BY word) - 1 AS place FROM {_CATALOG_WORDS_JOIN}
      WHERE dict_name = 'Lastnames' AND length(word) <= 200 AND word BETWEEN 'D' AND 'T')
WHERE place % 3 = 0
UNION ALL
SELECT 'first_name', row_number() OVER (ORDER BY lower(word), word) - 1, word FROM {_CATALOG_WORDS_JOIN}
WHERE dict_name = 'Firstnames' AND length(word) <= 20 AND lower(word) >= 'c'
"""

WORDS_AT_POSITIONS = f"""
SELECT request_id, dict_name, ordinal, word
FROM (SELECT request_id, dict_name, value_index AS ordinal
      FROM domain_requests JOIN value_domains USING (domain_id) WHERE kind = 'dictionary')
LEFT JOIN ({WORD_ORDINALS}) USING (dict_name, ordinal)
"""
