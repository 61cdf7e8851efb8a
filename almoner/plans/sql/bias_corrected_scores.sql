-- Decisions with halved odds and smeared amounts.
-- uses: scorecard_scores, score_campaign
WITH smearing AS (
    SELECT coalesce(avg(gift / amount), 1) AS factor FROM scorecard_scores
    WHERE scorecard = 'current' AND calibration = 1 AND gift > 0 AND amount > 0
), corrected AS (
    SELECT contact_id, solicit, prob / (2 - prob) AS corrected_prob,
           amount * (SELECT factor FROM smearing) AS corrected_amount
    FROM score_campaign
)
SELECT *, (corrected_prob * corrected_amount >= 2)::INTEGER AS corrected_solicit FROM corrected
