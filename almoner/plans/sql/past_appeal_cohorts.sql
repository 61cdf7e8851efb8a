WITH launches AS (
    SELECT campaign_id, year(launch_date)::INTEGER AS appeal_year,
           min(launch_date) OVER (PARTITION BY year(launch_date)) - 1 AS as_of_date
    FROM campaigns WHERE month(launch_date) = 6 AND year(launch_date) <= 2017
),
members AS (SELECT DISTINCT appeal_year, contact_id, as_of_date FROM actions JOIN launches USING (campaign_id)),
following AS (SELECT DISTINCT appeal_year - 1 AS appeal_year, as_of_date AS next_eve FROM members),
gifts AS (
    SELECT DISTINCT appeal_year, contact_id, act_id, amount AS gift, booked_at::DATE AS booked_on
    FROM acts JOIN launches USING (campaign_id) WHERE upper(act_type_id) = 'DO' AND amount > 0
)
SELECT appeal_year, contact_id, as_of_date,
       (count(gift) > 0)::INTEGER AS donation,
       coalesce(sum(gift), 0) AS amount,
       if(next_eve IS NULL, NULL, count(gift) FILTER (booked_on <= next_eve) > 0)::INTEGER AS known_donation,
       if(next_eve IS NULL, NULL, coalesce(sum(gift) FILTER (booked_on <= next_eve), 0)) AS known_amount
FROM members LEFT JOIN following USING (appeal_year) LEFT JOIN gifts USING (appeal_year, contact_id)
GROUP BY appeal_year, contact_id, as_of_date, next_eve
