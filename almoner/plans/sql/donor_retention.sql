-- Each year's new donors in every year since.
-- uses: distinct_gifts
WITH years AS (
    SELECT contact_id, year(act_date) AS gift_year, sum(amount) AS total
    FROM distinct_gifts WHERE act_date <= DATE '2018-06-25' GROUP BY ALL
), lives AS (
    SELECT contact_id, min(gift_year) AS first_year, unnest(range(min(gift_year), 2019)) AS gift_year
    FROM years GROUP BY contact_id
), filled AS (
    SELECT *, lag(total) OVER (PARTITION BY contact_id ORDER BY gift_year) AS total_before
    FROM lives LEFT JOIN years USING (contact_id, gift_year)
)
SELECT first_year::INTEGER AS first_year, gift_year::INTEGER AS gift_year, count(total) AS donors,
       coalesce(sum(total), 0) AS revenue, count(total) / count(*) AS retention,
       count(total) FILTER (total_before IS NULL AND gift_year > first_year) AS reactivated
FROM filled GROUP BY first_year, gift_year
