-- One row per contact and feature.
-- uses: donor_features
UNPIVOT (
    SELECT contact_id, calibration, COLUMNS(* EXCLUDE (contact_id, calibration, final_amount, will_donate))::DOUBLE
    FROM donor_features
) ON COLUMNS(* EXCLUDE (contact_id, calibration)) INTO NAME feature_name VALUE x
