-- Payments per solicitation in May and June of 2015 to 2018.
WITH asked AS (
    SELECT contact_id, count(*) AS n FROM actions
    WHERE month(action_date) IN (5, 6) AND year(action_date) BETWEEN 2015 AND 2018 GROUP BY contact_id
), paid AS (
    SELECT contact_id, count(*) AS n FROM acts
    WHERE month(act_date) IN (5, 6) AND year(act_date) BETWEEN 2015 AND 2018 GROUP BY contact_id
)
SELECT contact_id, asked.n AS may_june_solicitations, coalesce(paid.n, 0) AS may_june_donations,
       may_june_donations / asked.n AS may_june_conversion
FROM asked LEFT JOIN paid USING (contact_id)
