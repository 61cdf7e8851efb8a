-- Unbroken runs of months with a deduction.
WITH months AS (
    SELECT contact_id, date_trunc('month', act_date)::DATE AS first_day, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM acts)
    WHERE upper(act_type_id) = 'PA' AND amount > 0 AND act_date <= DATE '2018-06-25' GROUP BY ALL
), islands AS (
    SELECT *, year(first_day) * 12 + month(first_day)
                  - row_number() OVER (PARTITION BY contact_id ORDER BY first_day) AS island
    FROM months
)
SELECT contact_id, min(first_day) AS first_month, max(first_day) AS last_month, count(*)::INTEGER AS num_months,
       sum(total) AS total_amount, last_month >= DATE '2018-05-01' AS is_running
FROM islands GROUP BY contact_id, island
