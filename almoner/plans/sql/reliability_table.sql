-- Predicted and observed giving rates by probability band.
-- uses: scorecard_scores
SELECT scorecard, least(floor(20 * prob), 19)::INTEGER AS band, count(*) AS num_contacts,
       sum(gave)::BIGINT AS responders, avg(prob) AS mean_prob, avg(gave) AS response_rate
FROM scorecard_scores WHERE calibration = 1 AND prob IS NOT NULL GROUP BY scorecard, band
