-- Outcomes by tenth of each rule's ranking.
-- uses: scorecard_scores
WITH ranked AS (
    SELECT scorecard, gave, gift, avg(gave) OVER (PARTITION BY scorecard) AS base_rate,
           row_number() OVER (PARTITION BY scorecard ORDER BY round(score, 9) DESC, contact_id) AS place,
           (1 + 10 * (place - 1) // count(*) OVER (PARTITION BY scorecard))::INTEGER AS decile
    FROM scorecard_scores WHERE calibration = 1 AND score IS NOT NULL
), deciles AS (
    SELECT scorecard, decile, count(*) AS num_contacts, sum(gave)::BIGINT AS responders, sum(gift) AS revenue,
           avg(gave) / nullif(max(base_rate), 0) AS lift
    FROM ranked GROUP BY scorecard, decile
)
SELECT *, sum(revenue) OVER (PARTITION BY scorecard ORDER BY decile)
              / nullif(sum(revenue) OVER (PARTITION BY scorecard), 0) AS cumulative_revenue_share
FROM deciles
