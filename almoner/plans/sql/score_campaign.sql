-- The rule in use, applied to the contacts whose outcome is not known.
-- uses: scorecard_scores
SELECT contact_id, prob, amount, score, solicit FROM scorecard_scores WHERE scorecard = 'current' AND calibration = 0
