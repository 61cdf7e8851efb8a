-- Where each other rule agrees with and differs from the rule in use.
-- uses: scorecard_scores
SELECT rival.scorecard AS challenger,
       ['neither', 'challenger_only', 'current_only', 'both'][
           1 + coalesce(rival.solicit, 0) + 2 * coalesce(in_use.solicit, 0)
       ] AS swap_set,
       count(*) AS num_contacts, sum(rival.gave)::BIGINT AS responders, sum(rival.gift) AS revenue
FROM scorecard_scores rival JOIN scorecard_scores in_use USING (contact_id, calibration)
WHERE calibration = 1 AND in_use.scorecard = 'current' AND rival.scorecard <> 'current'
GROUP BY challenger, swap_set
