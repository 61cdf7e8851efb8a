-- Values that a model cannot use.
-- uses: donor_features, feature_values
SELECT contact_id, feature_name AS column_name, calibration, x AS bad_value
FROM feature_values
WHERE 1 + x <= 1e-9 AND feature_name IN (
    'conversion_rate', 'years_since_latest_donation', 'years_since_first_donation_ever', 'time_todonate_ratio',
    'consistency', 'max_do_donation', 'average_do_amount', 'max_overall_donation', 'avg_overall_amount',
    'max_summer_donation', 'avg_summer_donations'
)
UNION ALL
SELECT contact_id, 'final_amount', calibration, final_amount FROM donor_features
WHERE calibration = 1 AND final_amount < 0
UNION ALL
SELECT contact_id, 'will_donate', calibration, will_donate FROM donor_features
WHERE calibration = 1 AND will_donate NOT IN (0, 1)
