-- Every day that a contact was solicited, set against all their gift days.
-- uses: distinct_gifts
WITH asked AS (
    SELECT contact_id, action_date, row_number() OVER (PARTITION BY contact_id ORDER BY action_date) - 1 AS earlier
    FROM actions WHERE action_date IS NOT NULL GROUP BY contact_id, action_date
), days AS (
    SELECT contact_id, act_date, count(*) AS n, sum(amount) AS total FROM distinct_gifts GROUP BY ALL
)
SELECT contact_id, action_date,
       coalesce(sum(n) FILTER (act_date < action_date), 0)::BIGINT AS prior_gifts,
       sum(total) FILTER (act_date < action_date) / prior_gifts AS prior_avg_amount,
       (min(action_date - act_date) FILTER (act_date < action_date))::INTEGER AS days_since_gift,
       earlier AS prior_solicitation_days,
       max(if(act_date - action_date BETWEEN 0 AND 60, 1, 0)) AS gave_within_60_days
FROM asked LEFT JOIN days USING (contact_id) GROUP BY contact_id, action_date, earlier
