-- One row per contact with an automatic deduction.
SELECT contact_id, count(*) AS num_deductions, coalesce(sum(amount::DECIMAL(38, 9)), 0)::DOUBLE AS pa_total,
       if(pa_total > 0, 1, 0) AS pa_doner, max(act_date) AS last_date,
       max(amount) FILTER (act_date = latest) AS last_amount
FROM (SELECT *, max(act_date) OVER (PARTITION BY contact_id) AS latest FROM acts WHERE upper(act_type_id) = 'PA')
GROUP BY contact_id
