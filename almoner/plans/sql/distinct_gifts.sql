-- Dated one-off payments of a positive amount, each once.
SELECT DISTINCT * FROM acts WHERE upper(act_type_id) = 'DO' AND act_date IS NOT NULL AND amount > 0
