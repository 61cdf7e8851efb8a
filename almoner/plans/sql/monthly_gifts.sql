-- Contact months, each beside the same month of the two years before.
WITH months AS (
    SELECT contact_id, year(act_date)::INTEGER AS calendar_year, month(act_date)::INTEGER AS calendar_month,
           max(amount) AS max_amount, if(max(amount) > 0, 1, 0) AS gave
    FROM acts WHERE act_date IS NOT NULL GROUP BY contact_id, calendar_year, calendar_month
)
SELECT months.*, coalesce(one.gave, 0) AS gave_year_before, coalesce(two.gave, 0) AS gave_two_years_before
FROM months
LEFT JOIN (SELECT * REPLACE (calendar_year + 1 AS calendar_year) FROM months) one
    USING (contact_id, calendar_year, calendar_month)
LEFT JOIN (SELECT * REPLACE (calendar_year + 2 AS calendar_year) FROM months) two
    USING (contact_id, calendar_year, calendar_month)
