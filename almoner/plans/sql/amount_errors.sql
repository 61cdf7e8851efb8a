-- Squared errors of the predicted amounts.
-- uses: scorecard_scores
WITH pairs AS (
    SELECT scorecard, gift > 0 AND amount > 0 AS counts,
           CASE WHEN counts THEN gift END AS actual, CASE WHEN counts THEN amount END AS predicted
    FROM scorecard_scores WHERE calibration = 1
)
SELECT scorecard, count(actual) AS donors, avg((ln(actual) - ln(predicted)) ** 2) AS mse_log,
       avg((actual - predicted) ** 2) AS mse_amount, avg((ln(actual) - predicted) ** 2) AS mse_mixed_scale
FROM pairs GROUP BY scorecard
