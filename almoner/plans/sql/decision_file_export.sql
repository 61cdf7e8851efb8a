-- The lines of the decision list.
-- uses: score_campaign
SELECT contact_id, solicit, row_number() OVER (ORDER BY contact_id) AS line_number FROM score_campaign
