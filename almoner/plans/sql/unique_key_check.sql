-- Null and repeated keys of the two tables that have a row per contact.
WITH keys AS (
    SELECT *, key IS NOT NULL AND count(*) OVER (PARTITION BY table_name, key) > 1 AS is_repeated
    FROM (SELECT 'cohort' AS table_name, contact_id AS key FROM cohort UNION ALL SELECT 'contacts', id FROM contacts)
)
SELECT table_name, count(*) AS num_rows, count(DISTINCT key) AS distinct_keys, count(*) - count(key) AS null_keys,
       count(DISTINCT key) FILTER (is_repeated) AS repeated_keys, min(key) FILTER (is_repeated) AS first_repeated_key
FROM keys GROUP BY table_name
