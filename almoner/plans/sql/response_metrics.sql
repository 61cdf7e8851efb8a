-- Brier score, bias and, by the rank-sum formula, the area under the ROC curve.
-- uses: scorecard_scores
WITH ranked AS (
    SELECT scorecard, prob, CASE WHEN prob IS NOT NULL THEN gave END AS y,
           (rank() OVER by_prob + count(*) OVER by_prob) / 2 AS middle_rank
    FROM scorecard_scores WHERE calibration = 1
    WINDOW by_prob AS (PARTITION BY scorecard ORDER BY round(prob, 9) NULLS LAST)
)
SELECT scorecard, count(prob) AS scored, count(*) - scored AS unscored, avg((y - prob) ** 2) AS brier,
       avg(prob) AS mean_prob, avg(y) AS response_rate,
       (sum(y * middle_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM ranked GROUP BY scorecard
