-- Every cohort contact scored by every scorecard, beside the contact's outcome.
-- uses: term_values
WITH sums AS (
    SELECT scorecard, model_name, contact_id, sum(weight * x ORDER BY term_name) AS total,
           count(x) < count(*) AS is_undefined
    FROM scorecards JOIN term_values USING (term_name) GROUP BY ALL
), predictors AS (
    SELECT scorecard, contact_id, calibration, if(donation = 1, 1, 0) AS gave, coalesce(amount, 0) AS gift,
           CASE WHEN response.is_undefined THEN NULL ELSE coalesce(response.total, 0) END AS log_odds,
           CASE WHEN size.is_undefined THEN NULL ELSE coalesce(size.total, 0) END AS log_amount
    FROM (SELECT *, unnest((SELECT list(DISTINCT scorecard) FROM scorecards)) AS scorecard FROM cohort)
    LEFT JOIN (FROM sums WHERE model_name = 'response') response USING (scorecard, contact_id)
    LEFT JOIN (FROM sums WHERE model_name = 'amount') size USING (scorecard, contact_id)
)
SELECT scorecard, contact_id, calibration, gave, gift, log_odds,
       1 / (1 + exp(-log_odds)) AS prob,
       CASE WHEN isfinite(exp(log_amount)) THEN exp(log_amount) END AS amount,
       prob * amount AS score,
       (score >= 2)::INTEGER AS solicit
FROM predictors
