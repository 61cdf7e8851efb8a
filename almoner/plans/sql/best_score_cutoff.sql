-- The most profitable threshold of each rule. Soliciting nobody is a candidate too.
-- uses: scorecard_scores
WITH candidates AS (
    SELECT scorecard, round(score, 9) AS cutoff, count(*) OVER from_top AS solicited,
           round(sum(gift - 2) OVER from_top, 2) AS profit
    FROM scorecard_scores WHERE calibration = 1 AND score IS NOT NULL
    WINDOW from_top AS (PARTITION BY scorecard ORDER BY round(score, 9) DESC)
    UNION ALL
    SELECT scorecard, NULL, 0, 0 FROM scorecards
)
FROM candidates QUALIFY row_number() OVER (PARTITION BY scorecard ORDER BY profit DESC, cutoff DESC NULLS FIRST) = 1
