-- Payments after their corrections. The payment itself counts as the oldest version.
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY corrected_at NULLS FIRST, correction_id) AS age
    FROM (FROM acts UNION ALL BY NAME FROM act_corrections SEMI JOIN acts USING (act_id))
)
SELECT act_id,
       arg_max(contact_id, age) FILTER (contact_id IS NOT NULL) AS contact_id,
       arg_max(act_date, age) FILTER (act_date IS NOT NULL) AS act_date,
       arg_max(amount, age) FILTER (amount IS NOT NULL) AS amount,
       arg_max(act_type_id, age) FILTER (act_type_id IS NOT NULL) AS act_type_id,
       count(DISTINCT correction_id) AS num_corrections
FROM versions GROUP BY act_id HAVING count(*) FILTER (is_void) = 0
