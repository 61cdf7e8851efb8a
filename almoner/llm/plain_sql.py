"""DuckDB reference queries for the jobs that can be expressed in SQL, using their default settings.

The queries favour clarity over speed, so they serve as an independent check of the Spark plans.
"""

REPEATED_LINES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
boilerplate AS (
    SELECT key, max(doc_id) AS keeper FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5
),
judged AS (
    SELECT keyed.*, boilerplate.key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN boilerplate ON keyed.key = boilerplate.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""

HOST_QUALITY_RULES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
windows AS (
    SELECT row_id, position, list(word) OVER five AS five_words FROM words
    WINDOW five AS (PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
recurring AS (
    SELECT row_id, position FROM windows WHERE len(five_words) = 5
    QUALIFY count(*) OVER (PARTITION BY row_id, five_words) > 1
),
repeats AS (
    SELECT row_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_id, unnest(range(position, position + 5)) AS covered FROM recurring) GROUP BY row_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeated,
           n_words < 10 OR 100 * n_repeated > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 50 * len(lines) AS failed
    FROM texts LEFT JOIN repeats USING (row_id)
),
hosts AS (SELECT host, count(*) AS n, count(*) FILTER (failed) AS f FROM measured WHERE host IS NOT NULL GROUP BY host),
pooled AS (SELECT *, sum(f) OVER () / sum(n) OVER () AS mean, count(*) OVER () - 1 AS freedom FROM hosts),
spread AS (
    SELECT *, sum(n * (f / n - mean) ** 2) OVER () / nullif(mean * (1 - mean), 0) - freedom AS excess,
           sum(n) OVER () - sum(n * n) OVER () / sum(n) OVER () - freedom AS room
    FROM pooled
),
rates AS (
    SELECT host, if(excess > 0 AND room > 0, least(greatest(room / excess - 1, 2), 1e6), 1e6) AS strength,
           (f + mean * strength) / (n + strength) AS host_failure_rate
    FROM spread
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeated AS n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM measured LEFT JOIN rates USING (host)
"""
