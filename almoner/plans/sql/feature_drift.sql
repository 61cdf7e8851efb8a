-- Means and Kolmogorov-Smirnov distance between the two cohorts.
-- uses: feature_values
WITH shares AS (
    SELECT *, sum(calibration) OVER up_to / nullif(sum(calibration) OVER whole, 0)
                  - sum(1 - calibration) OVER up_to / nullif(sum(1 - calibration) OVER whole, 0) AS difference
    FROM feature_values WHERE calibration IN (0, 1)
    WINDOW whole AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY round(x, 9))
)
SELECT feature_name, avg(x) FILTER (calibration = 1) AS training_mean, avg(x) FILTER (calibration = 0) AS scoring_mean,
       max(abs(difference)) AS ks_distance
FROM shares GROUP BY feature_name
