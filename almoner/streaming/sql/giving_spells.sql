-- Runs of gifts that are at most a year apart.
-- uses: distinct_gifts
WITH gaps AS (
    SELECT *, act_date - lag(act_date) OVER (PARTITION BY contact_id ORDER BY act_date) AS gap
    FROM distinct_gifts WHERE act_date <= DATE '2018-06-25'
), numbered AS (
    SELECT *, count(*) FILTER (gap > 365) OVER (PARTITION BY contact_id ORDER BY act_date) AS spell FROM gaps
)
SELECT contact_id, min(act_date) AS first_date, max(act_date) AS last_date, count(*) AS num_gifts,
       sum(amount) AS total_amount, DATE '2018-06-25' - last_date > 365 AS has_lapsed
FROM numbered GROUP BY contact_id, spell
