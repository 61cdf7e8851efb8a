-- One row per contact and term that a scorecard can name.
-- uses: donor_features, feature_values
SELECT contact_id, 'intercept' AS term_name, 1::DOUBLE AS x FROM donor_features
UNION ALL
SELECT contact_id, feature_name, x FROM feature_values
UNION ALL
SELECT contact_id, 'log1p_' || feature_name, CASE WHEN 1 + x > 1e-9 THEN ln(1 + x) END FROM feature_values
