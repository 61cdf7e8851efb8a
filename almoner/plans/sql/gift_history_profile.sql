-- One row per contact with a one-off payment.
WITH donors AS (
    SELECT contact_id, min(act_date) AS first_gift_date, max(act_date) AS last_gift_date, count(amount) AS n,
           avg(amount) AS mean, max(amount) AS largest,
           (DATE '2018-06-25' - last_gift_date) / 365 AS recency, (DATE '2018-06-25' - first_gift_date) / 365 AS tenure
    FROM acts WHERE upper(act_type_id) = 'DO' GROUP BY contact_id
)
SELECT contact_id, first_gift_date, last_gift_date, n AS num_donations,
       coalesce(mean, 0) AS average_do_amount,
       coalesce(largest, 0) AS max_do_donation,
       coalesce(recency, 0) AS years_since_latest_donation,
       coalesce(tenure, 0) AS years_since_first_donation_ever,
       coalesce((tenure - recency) / nullif(n, 0), 0) AS consistency,
       coalesce(recency / nullif(consistency, 0), 0) AS time_todonate_ratio
FROM donors
