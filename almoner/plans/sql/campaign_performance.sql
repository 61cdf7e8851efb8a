-- Reach, response and revenue of every campaign.
WITH asked AS (SELECT DISTINCT campaign_id, contact_id, action_date FROM actions),
paid AS (SELECT DISTINCT * FROM acts WHERE upper(act_type_id) = 'DO'),
reach AS (SELECT campaign_id, count(*) AS sent, count(DISTINCT contact_id) AS audience FROM asked GROUP BY ALL),
response AS (
    SELECT campaign_id, count(DISTINCT contact_id) AS answered
    FROM paid SEMI JOIN asked USING (campaign_id, contact_id) WHERE amount > 0 GROUP BY ALL
), income AS (SELECT campaign_id, sum(amount) AS euros FROM paid GROUP BY ALL)
SELECT campaign_id, channel_code, coalesce(sent, 0) AS solicitations, coalesce(audience, 0) AS reached,
       coalesce(answered, 0) AS responders, responders / audience AS response_rate,
       round(coalesce(euros, 0), 2) AS revenue, round(coalesce(euros, 0) - 2 * solicitations, 2) AS net_revenue
FROM campaigns
LEFT JOIN reach USING (campaign_id)
LEFT JOIN response USING (campaign_id)
LEFT JOIN income USING (campaign_id)
