-- Counts of defects per source table.
WITH checks AS (
    SELECT 'cohort' AS table_name, count(*) AS "rows", count(DISTINCT contact_id) AS distinct_keys,
           count(*) - count(contact_id) AS null_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort)) AS repeated_rows,
           (SELECT count(*) FROM cohort ANTI JOIN contacts ON id = contact_id) AS no_contact,
           count(*) FILTER (calibration NOT IN (0, 1) OR donation NOT IN (0, 1)) AS bad_flag,
           count(*) FILTER (calibration = 1 AND if(donation = 1, 1, 0) + if(amount > 0, 1, 0) = 1) AS label_conflict
    FROM cohort
    UNION ALL BY NAME
    SELECT 'contacts' AS table_name, count(*) AS "rows", count(DISTINCT id) AS distinct_keys,
           count(*) - count(id) AS null_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS repeated_rows,
           count(*) FILTER (upper(prefix_id) NOT IN ('MR', 'MME', 'MLLE', 'MMME', 'AU', 'DR', 'NA', '0'))
               AS unknown_prefix
    FROM contacts
    UNION ALL BY NAME
    SELECT 'acts' AS table_name, count(*) AS "rows", count(DISTINCT contact_id) AS distinct_keys,
           count(*) - count(contact_id) AS null_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acts)) AS repeated_rows,
           (SELECT count(*) FROM acts ANTI JOIN contacts ON id = contact_id) AS no_contact,
           count(*) - count(act_date) AS null_date,
           count(*) FILTER (act_date > DATE '2018-06-25') AS after_as_of,
           count(*) - count(amount) AS null_amount,
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) - count(*) FILTER (upper(act_type_id) IN ('DO', 'PA')) AS unknown_type
    FROM acts
    UNION ALL BY NAME
    SELECT 'actions' AS table_name, count(*) AS "rows", count(DISTINCT contact_id) AS distinct_keys,
           count(*) - count(contact_id) AS null_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actions)) AS repeated_rows,
           (SELECT count(*) FROM actions ANTI JOIN contacts ON id = contact_id) AS no_contact,
           count(*) - count(action_date) AS null_date,
           count(*) FILTER (action_date > DATE '2018-06-25') AS after_as_of
    FROM actions
)
UNPIVOT checks ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE found
