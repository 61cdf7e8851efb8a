-- Response by the number of solicitations in the year before.
-- uses: distinct_gifts
WITH days AS (SELECT DISTINCT contact_id, action_date FROM actions WHERE action_date IS NOT NULL),
asked AS (
    SELECT contact_id, this.action_date,
           (count(*) FILTER (this.action_date - other.action_date BETWEEN 1 AND 365))::INTEGER AS pressure,
           min(other.action_date) FILTER (other.action_date > this.action_date) AS next_date
    FROM days this JOIN days other USING (contact_id) GROUP BY contact_id, this.action_date
)
SELECT pressure, count(*) AS solicitations,
       count(*) FILTER (act_date <= action_date + 60 AND (next_date IS NULL OR act_date < next_date)) AS answered,
       answered / solicitations AS response_rate
FROM asked ASOF LEFT JOIN distinct_gifts gift ON gift.contact_id = asked.contact_id AND action_date <= act_date
WHERE action_date <= DATE '2018-04-26' GROUP BY pressure
