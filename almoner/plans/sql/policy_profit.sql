-- The result of each rule's decisions.
-- uses: scorecard_scores
SELECT scorecard, count(*) FILTER (solicit = 1) AS solicited,
       sum(if(solicit = 1, gift, 0)) AS revenue,
       sum(if(solicit = 1, gift - 2, 0)) AS profit,
       sum(if(solicit = 1, score - 2, 0)) AS expected_profit,
       sum(gift - 2) AS profit_if_all,
       sum(greatest(gift - 2, 0)) AS best_profit
FROM scorecard_scores WHERE calibration = 1 GROUP BY scorecard
