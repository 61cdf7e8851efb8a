-- Kaplan-Meier curves of the wait for the next gift.
-- uses: distinct_gifts
WITH waits AS (
    SELECT if(row_number() OVER life = 1, 'first', 'repeat') AS wait_kind, lead(act_date) OVER life AS next_day,
           (coalesce(next_day, DATE '2018-06-25') - act_date)::INTEGER AS wait_days
    FROM (SELECT DISTINCT contact_id, act_date FROM distinct_gifts WHERE act_date <= DATE '2018-06-25')
    WINDOW life AS (PARTITION BY contact_id ORDER BY act_date)
), lengths AS (
    SELECT wait_kind, wait_days, at_risk, count(*) AS completed
    FROM (SELECT *, count(*) OVER (PARTITION BY wait_kind ORDER BY wait_days DESC) AS at_risk FROM waits)
    WHERE next_day IS NOT NULL GROUP BY ALL
)
SELECT *, product(1 - completed / at_risk) OVER (PARTITION BY wait_kind ORDER BY wait_days) AS still_waiting
FROM lengths
