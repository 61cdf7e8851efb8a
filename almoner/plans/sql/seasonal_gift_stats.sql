-- Payments by contact and third of the year.
SELECT contact_id, ['jan_apr', 'may_aug', 'sep_dec'][(month(act_date) + 3) // 4] AS season, count(*) AS num_acts,
       coalesce(max(amount), 0) AS max_amount, coalesce(avg(amount), 0) AS avg_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY contact_id) AS act_share
FROM acts WHERE act_date IS NOT NULL GROUP BY contact_id, season
