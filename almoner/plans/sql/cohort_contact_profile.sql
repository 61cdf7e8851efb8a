-- Salutation and geography of every cohort row.
SELECT contact_id, calibration, id IS NOT NULL AS has_contact,
       CASE WHEN id IS NULL THEN 'none'
            WHEN upper(prefix_id) IN ('MME', 'MLLE') THEN 'female'
            WHEN upper(prefix_id) = 'MR' THEN 'male'
            WHEN upper(prefix_id) = 'MMME' THEN 'couple'
            WHEN upper(prefix_id) IN ('AU', 'DR', 'NA', '0') OR prefix_id IS NULL THEN 'unknown'
            ELSE 'none' END AS salutation,
       zip_code, town_clean, code_geo
FROM cohort LEFT JOIN contacts ON id = contact_id
