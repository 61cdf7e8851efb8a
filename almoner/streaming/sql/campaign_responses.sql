-- Gifts beside the solicitations of their campaign in the 60 days up to them.
-- uses: distinct_gifts
SELECT act_id, action_date, contact_id, campaign_id, amount, (act_date - action_date)::INTEGER AS days_to_gift
FROM distinct_gifts
JOIN (SELECT DISTINCT contact_id, campaign_id, action_date FROM actions) USING (contact_id, campaign_id)
WHERE act_date - action_date BETWEEN 0 AND 60
