WITH gifts AS (
    SELECT DISTINCT act_id, contact_id, act_date, amount FROM acts
    WHERE upper(act_type_id) = 'DO' AND amount > 0 AND act_date IS NOT NULL
),
finished AS (SELECT campaign_id, launch_date FROM campaigns WHERE launch_date <= DATE '2018-04-26'),
donors AS (
    SELECT campaign_id, contact_id,
           count(*) FILTER (act_date < launch_date) AS prior_gifts,
           min(launch_date - act_date) FILTER (act_date < launch_date) // 365 AS years_silent,
           coalesce(sum(amount) FILTER (act_date - launch_date BETWEEN 0 AND 60), 0) AS outcome
    FROM finished, gifts GROUP BY campaign_id, contact_id HAVING prior_gifts > 0
),
alike AS (
    SELECT campaign_id, count(asked) AS solicited, count(*) - count(asked) AS controls,
           sum(outcome) FILTER (asked) AS revenue, avg(outcome) FILTER (asked IS NULL) AS control_outcome
    FROM donors
    LEFT JOIN (SELECT DISTINCT campaign_id, contact_id, true AS asked FROM actions) USING (campaign_id, contact_id)
    GROUP BY campaign_id, prior_gifts, years_silent HAVING solicited > 0 AND controls > 0
)
SELECT campaign_id,
       coalesce(sum(solicited), 0)::BIGINT AS solicited,
       coalesce(sum(controls), 0)::BIGINT AS controls,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(solicited * control_outcome), 0) AS baseline_revenue,
       coalesce(sum(revenue - solicited * (control_outcome + 2)), 0) AS incremental_profit
FROM finished LEFT JOIN alike USING (campaign_id) GROUP BY campaign_id
