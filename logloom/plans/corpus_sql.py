"""DuckDB SQL equivalents of the ``corpus`` queries, over the same tables."""

_TOKEN_PATTERN = r"'[^ \t\n\r\f]+'"

LINE_WORDS = f"""
SELECT file_id, byte_offset, unnest(regexp_extract_all(line, {_TOKEN_PATTERN})) AS word FROM text_lines
"""

_LANGUAGE_COUNTS = f"""
SELECT lang, lower(token) AS word, count(*) AS cnt
FROM (SELECT lang, unnest(regexp_extract_all(text, {_TOKEN_PATTERN})) AS token FROM documents)
GROUP BY ALL
"""

TOP_WORDS = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word))::INTEGER AS word_rank,
       word, cnt, cnt / sum(cnt) OVER (PARTITION BY lang) AS share
FROM ({_LANGUAGE_COUNTS}) QUALIFY word_rank <= 100
"""

VOCABULARIES = f"""
SELECT 'vocab_' || lang AS dict_name,
       row_number() OVER (PARTITION BY lang ORDER BY word) - 1 AS ordinal, word, cnt
FROM ({_LANGUAGE_COUNTS}) WHERE lang IS NOT NULL AND length(word) <= 200
"""

DICTIONARY_COVERAGE = f"""
WITH corpus AS (SELECT lower(word) AS word, count(*) AS cnt FROM ({LINE_WORDS}) GROUP BY 1),
folded AS (SELECT DISTINCT dict_id, lower(word) AS word FROM dictionary_words)
SELECT dict_name, count(folded.word) AS entries, count(cnt) AS entries_seen,
       coalesce(sum(cnt), 0)::BIGINT AS occurrences,
       coalesce(sum(cnt), 0) / (SELECT sum(cnt) FROM corpus) AS coverage
FROM dictionary_catalog LEFT JOIN folded USING (dict_id) LEFT JOIN corpus USING (word)
GROUP BY dict_name
"""

WORD_PAIRS = f"""
WITH words AS (SELECT DISTINCT * FROM ({LINE_WORDS}))
SELECT a.word AS word_a, b.word AS word_b, count(*) AS line_count
FROM words a JOIN words b USING (file_id, byte_offset)
WHERE a.word < b.word GROUP BY ALL HAVING count(*) >= 5
"""
