-- The mailing at every cost from 25 cents to 10 euros.
-- uses: score_campaign
SELECT range::INTEGER AS cost_cents, count(score) AS solicited, coalesce(sum(score), 0) AS expected_revenue,
       coalesce(sum(score - range / 100), 0) AS expected_profit
FROM range(25, 1001, 25) LEFT JOIN score_campaign ON score >= range / 100 GROUP BY range
