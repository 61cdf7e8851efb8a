-- One row per model, usable training contact and term.
-- uses: response_design, amount_design
WITH response AS (FROM response_design WHERE calibration = 1 AND will_donate IN (0, 1) AND COLUMNS(*) IS NOT NULL),
amount AS (FROM amount_design WHERE calibration = 1 AND COLUMNS(*) IS NOT NULL)
SELECT 'response' AS model_name, contact_id, will_donate::DOUBLE AS y, term_name, x
FROM (UNPIVOT response ON COLUMNS(* EXCLUDE (contact_id, calibration, will_donate)) INTO NAME term_name VALUE x)
UNION ALL
SELECT 'amount', contact_id, log_final_amount, term_name, x
FROM (UNPIVOT amount ON COLUMNS(* EXCLUDE (contact_id, calibration, log_final_amount)) INTO NAME term_name VALUE x)
