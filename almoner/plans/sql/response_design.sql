-- Label and terms of the response model.
-- uses: donor_features, term_values
SELECT contact_id, calibration, will_donate, terms.* EXCLUDE (contact_id)
FROM donor_features JOIN (
    PIVOT term_values ON term_name IN (
        'log1p_conversion_rate', 'conversion_rate', 'log1p_years_since_latest_donation',
        'log1p_years_since_first_donation_ever', 'may_june_conversion', 'log1p_time_todonate_ratio', 'consistency',
        'log1p_consistency', 'average_do_amount', 'num_solicitations', 'avg_summer_donations', 'avg_overall_amount',
        'max_summer_donation', 'num_donations', 'num_summer_donations', 'max_do_donation', 'is_female', 'is_male',
        'is_couple', 'is_gender_unkown', 'pa_doner', 'max_overall_donation', 'donated_june16', 'donated_june17'
    ) USING max(x)
) terms USING (contact_id)
