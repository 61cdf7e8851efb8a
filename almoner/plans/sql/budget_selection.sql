-- The best contacts that half a euro per scored contact pays for.
-- uses: score_campaign
SELECT contact_id, row_number() OVER best_first AS priority, score, sum(score - 2) OVER best_first AS cumulative_profit
FROM score_campaign WHERE solicit = 1
WINDOW best_first AS (ORDER BY round(score, 9) DESC, contact_id)
QUALIFY priority <= (SELECT count(*) // 4 FROM score_campaign)
