-- Gifts per solicitation by contact and year.
WITH asked AS (
    SELECT contact_id, year(action_date)::INTEGER AS calendar_year, count(*) AS n
    FROM actions WHERE action_date IS NOT NULL GROUP BY ALL
), gave AS (
    SELECT contact_id, year(act_date)::INTEGER AS calendar_year, count(*) AS n
    FROM acts WHERE upper(act_type_id) = 'DO' AND act_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT contact_id, calendar_year, coalesce(asked.n, 0) AS solicitations, coalesce(gave.n, 0) AS donations,
       coalesce(gave.n / asked.n, 0) AS conversion_rate,
       coalesce(sum(gave.n) OVER life / sum(asked.n) OVER life, 0) AS lifetime_conversion_rate
FROM asked FULL JOIN gave USING (contact_id, calendar_year)
WINDOW life AS (PARTITION BY contact_id ORDER BY calendar_year)
