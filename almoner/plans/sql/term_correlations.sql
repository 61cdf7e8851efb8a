-- Correlations among the response terms and the label.
-- uses: training_values
WITH variables AS (
    SELECT contact_id, term_name, x FROM training_values WHERE model_name = 'response'
    UNION
    SELECT contact_id, 'will_donate', y FROM training_values WHERE model_name = 'response'
)
SELECT a.term_name AS term_a, b.term_name AS term_b, count(*) AS row_count,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM variables a JOIN variables b ON a.contact_id = b.contact_id AND a.term_name < b.term_name
GROUP BY a.term_name, b.term_name
