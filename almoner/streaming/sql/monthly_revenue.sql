-- Totals by month and payment type.
SELECT date_trunc('month', act_date)::DATE AS act_month,
       if(upper(act_type_id) IN ('DO', 'PA'), upper(act_type_id), 'other') AS act_kind,
       count(*) AS num_acts, round(coalesce(sum(amount), 0), 2) AS revenue,
       count(*) FILTER (booked_at::DATE - act_date > 30) AS late_acts
FROM (SELECT DISTINCT * FROM acts) WHERE act_date IS NOT NULL GROUP BY act_month, act_kind
