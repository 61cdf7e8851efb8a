-- Labels and features of every cohort row, from one aggregate per group of features.
WITH one_off AS (
    SELECT contact_id,
           (DATE '2018-06-25' - max(act_date)) / 365 AS recency,
           (DATE '2018-06-25' - min(act_date)) / 365 AS tenure,
           avg(amount) AS mean, max(amount) AS largest, count(amount) AS n
    FROM acts WHERE upper(act_type_id) = 'DO' GROUP BY contact_id
), paid AS (
    SELECT contact_id, max(amount) AS largest, avg(amount) AS mean,
           sum(amount::DECIMAL(38, 9)) FILTER (upper(act_type_id) = 'PA') AS deducted,
           count(*) FILTER (month(act_date) IN (5, 6) AND year(act_date) BETWEEN 2015 AND 2018) AS in_window,
           count(*) FILTER (amount > 0 AND date_trunc('month', act_date) = DATE '2016-06-01') AS in_june16,
           count(*) FILTER (amount > 0 AND date_trunc('month', act_date) = DATE '2017-06-01') AS in_june17
    FROM acts GROUP BY contact_id
), summer AS (
    SELECT contact_id, max(amount) AS largest, avg(amount) AS mean, count(*) AS n
    FROM acts WHERE month(act_date) BETWEEN 5 AND 8 GROUP BY contact_id
), asked AS (
    SELECT contact_id, count(action_date) AS n,
           count(*) FILTER (month(action_date) IN (5, 6) AND year(action_date) BETWEEN 2015 AND 2018) AS in_window
    FROM actions GROUP BY contact_id
), people AS (
    SELECT id AS contact_id, upper(coalesce(prefix_id, '0')) AS prefix FROM contacts
)
SELECT contact_id, calibration,
       coalesce(amount, 0) AS final_amount,
       coalesce(donation, 0) AS will_donate,
       coalesce(recency, 0) AS years_since_latest_donation,
       coalesce(tenure, 0) AS years_since_first_donation_ever,
       coalesce(one_off.mean, 0) AS average_do_amount,
       coalesce(one_off.n, 0) AS num_donations,
       coalesce(asked.n, 0) AS num_solicitations,
       coalesce(one_off.n / nullif(asked.n, 0), 0) AS conversion_rate,
       if(deducted > 0, 1, 0) AS pa_doner,
       coalesce(recency / nullif((tenure - recency) / nullif(one_off.n, 0), 0), 0) AS time_todonate_ratio,
       coalesce((tenure - recency) / nullif(one_off.n, 0), 0) AS consistency,
       coalesce(one_off.largest, 0) AS max_do_donation,
       coalesce(paid.largest, 0) AS max_overall_donation,
       coalesce(paid.mean, 0) AS avg_overall_amount,
       coalesce(summer.largest, 0) AS max_summer_donation,
       coalesce(summer.mean, 0) AS avg_summer_donations,
       coalesce(summer.n, 0) AS num_summer_donations,
       coalesce(paid.in_window / nullif(asked.in_window, 0), 0) AS may_june_conversion,
       if(prefix IN ('MME', 'MLLE'), 1, 0) AS is_female,
       if(prefix = 'MR', 1, 0) AS is_male,
       if(prefix IN ('AU', 'DR', 'NA', '0'), 1, 0) AS is_gender_unkown,
       if(prefix = 'MMME', 1, 0) AS is_couple,
       if(in_june16 > 0, 1, 0) AS donated_june16,
       if(in_june17 > 0, 1, 0) AS donated_june17
FROM cohort
LEFT JOIN one_off USING (contact_id)
LEFT JOIN paid USING (contact_id)
LEFT JOIN summer USING (contact_id)
LEFT JOIN asked USING (contact_id)
LEFT JOIN people USING (contact_id)
