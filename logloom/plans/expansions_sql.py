"""DuckDB reference queries for the ``expansions`` plans, run on the same tables."""

from logloom.plans.corpus_sql import LINE_WORDS

_KEYPAD_DIGITS = (
    "translate(word, 'abcdefghijklmnopqrstuvwxyz', '22233344455566677778889999')"
)

PART_TRIPLES = """
WITH parts AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem)
SELECT l_orderkey, a.l_partkey AS part_1, b.l_partkey AS part_2, c.l_partkey AS part_3
FROM parts a JOIN parts b USING (l_orderkey) JOIN parts c USING (l_orderkey)
WHERE a.l_partkey < b.l_partkey AND b.l_partkey < c.l_partkey
"""

CODE_SPELLINGS = f"""
WITH RECURSIVE letters AS (
    SELECT word AS letter, {_KEYPAD_DIGITS} AS digit
    FROM (SELECT unnest(string_split('abcdefghijklmnopqrstuvwxyz', '')) AS word)),
codes AS (
    SELECT *, length(regexp_replace(digits, '[^79]', '', 'g')) AS wide_keys,
           CASE WHEN digits IS NULL OR NOT regexp_full_match(digits, '[2-9]*') THEN 'invalid'
                WHEN pow(4, wide_keys) * pow(3, length(digits) - wide_keys) > 1000000
                THEN 'too_many' ELSE 'ok' END AS outcome
    FROM keypad_codes),
spelled AS (
    SELECT code_id, digits AS rest, '' AS spelling FROM codes WHERE outcome = 'ok'
    UNION ALL
    SELECT code_id, rest[2:], spelling || letter FROM spelled JOIN letters ON rest[1] = digit)
SELECT code_id, spelling, 'ok' AS outcome FROM spelled WHERE rest = ''
UNION ALL
SELECT code_id, NULL, outcome FROM codes WHERE outcome <> 'ok'
"""

CODE_MATCHES = f"""
WITH candidates AS (
    SELECT DISTINCT lower(word) AS word
    FROM dictionary_words JOIN dictionary_catalog USING (dict_id)
    WHERE dict_name IN ('Englishwords', 'Englishwords_lower')
      AND regexp_full_match(word, '[A-Za-z]+'))
SELECT code_id, count(word) AS match_count,
       coalesce(list(word ORDER BY word) FILTER (word IS NOT NULL), []) AS words
FROM keypad_codes LEFT JOIN candidates ON digits = {_KEYPAD_DIGITS} GROUP BY code_id
"""

CODE_SUGGESTIONS = f"""
WITH counts AS (
    SELECT lower(word) AS word, count(*) AS cnt FROM ({LINE_WORDS})
    WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY 1)
SELECT code_id,
       (row_number() OVER (PARTITION BY code_id ORDER BY cnt DESC, word))::INTEGER AS suggestion_no,
       word, cnt / sum(cnt) OVER (PARTITION BY code_id) AS probability
FROM keypad_codes JOIN counts ON digits = {_KEYPAD_DIGITS} QUALIFY suggestion_no <= 3
"""
