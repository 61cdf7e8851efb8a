-- Each contact's three largest contributions to the log odds.
-- uses: score_campaign, term_values
WITH contributions AS (
    SELECT contact_id, term_name, weight * (x - avg(x) OVER (PARTITION BY term_name)) AS contribution
    FROM score_campaign JOIN term_values USING (contact_id) JOIN scorecards USING (term_name)
    WHERE prob IS NOT NULL AND scorecard = 'current' AND model_name = 'response' AND term_name <> 'intercept'
)
SELECT contact_id,
       (row_number() OVER (PARTITION BY contact_id ORDER BY round(abs(contribution), 9) DESC, term_name))::INTEGER
           AS reason_rank,
       term_name, contribution
FROM contributions QUALIFY reason_rank <= 3
