-- The rule in use with one response term at a time held at its mean.
-- uses: scorecard_scores, term_values
WITH ablated AS (
    SELECT *, 1 / (1 + exp(-(log_odds + weight * (avg(x) OVER (PARTITION BY term_name) - x)))) AS new_prob
    FROM scorecard_scores JOIN scorecards USING (scorecard) JOIN term_values USING (contact_id, term_name)
    WHERE scorecard = 'current' AND model_name = 'response' AND term_name <> 'intercept'
        AND calibration = 1 AND score IS NOT NULL
)
SELECT term_name, avg((gave - prob) ** 2) AS base_brier, avg((gave - new_prob) ** 2) AS ablated_brier,
       count(*) FILTER ((score >= 2) <> (new_prob * amount >= 2)) AS changed_decisions
FROM ablated GROUP BY term_name
