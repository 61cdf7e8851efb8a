-- Log label and terms of the amount model.
-- uses: donor_features, term_values
SELECT contact_id, calibration,
       CASE WHEN calibration = 1 AND final_amount > 0 THEN ln(final_amount) END AS log_final_amount,
       terms.* EXCLUDE (contact_id)
FROM donor_features JOIN (
    PIVOT term_values ON term_name IN (
        'log1p_max_do_donation', 'log1p_average_do_amount', 'log1p_max_overall_donation',
        'log1p_avg_overall_amount', 'log1p_max_summer_donation', 'log1p_avg_summer_donations'
    ) USING max(x)
) terms USING (contact_id)
WHERE calibration = 0 OR (calibration = 1 AND final_amount <> 0)
