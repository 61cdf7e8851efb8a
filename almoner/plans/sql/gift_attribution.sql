-- Every gift with the latest solicitation in the 60 days up to it.
-- uses: distinct_gifts
SELECT act_id, gift.contact_id, amount, action_date AS solicited_on, (act_date - action_date)::INTEGER AS days_to_gift,
       asked.campaign_id
FROM distinct_gifts gift
LEFT JOIN (SELECT DISTINCT contact_id, action_date, campaign_id FROM actions) asked
    ON asked.contact_id = gift.contact_id AND action_date <= act_date AND action_date >= act_date - 60
QUALIFY row_number() OVER (PARTITION BY act_id ORDER BY action_date DESC, asked.campaign_id NULLS LAST) = 1
