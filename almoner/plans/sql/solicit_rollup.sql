-- The mailing by postal zone and salutation, with subtotals.
-- uses: score_campaign, cohort_contact_profile
WITH addressed AS (
    SELECT *, if(regexp_full_match(zip_code, '[0-9]{5}'), zip_code[:2], 'unknown') AS area
    FROM score_campaign JOIN cohort_contact_profile USING (contact_id)
)
SELECT coalesce(area, 'all') AS postal_zone, coalesce(salutation, 'all') AS salutation, count(*) AS num_contacts,
       count(*) FILTER (solicit = 1) AS solicited, count(*) - count(solicit) AS undecided,
       coalesce(sum(score) FILTER (solicit = 1), 0) AS expected_revenue
FROM addressed GROUP BY CUBE (area, addressed.salutation) HAVING count(*) > 0
