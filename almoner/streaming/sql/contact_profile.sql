-- Gifts and solicitations of every contact in either feed.
WITH paid AS (
    SELECT contact_id, max(act_date) FILTER (is_one_off) AS last_gift_date, count(amount) FILTER (is_one_off) AS n,
           avg(amount) FILTER (is_one_off) AS mean, max(amount) FILTER (is_one_off) AS largest
    FROM (SELECT *, upper(act_type_id) = 'DO' AS is_one_off FROM acts) GROUP BY contact_id
), asked AS (
    SELECT contact_id, count(action_date) AS n, max(action_date) AS last_solicited FROM actions GROUP BY contact_id
)
SELECT contact_id, last_gift_date, coalesce(paid.n, 0) AS num_donations, coalesce(mean, 0) AS average_do_amount,
       coalesce(largest, 0) AS max_do_donation, coalesce(asked.n, 0) AS num_solicitations, last_solicited,
       coalesce(paid.n / nullif(asked.n, 0), 0) AS conversion_rate
FROM paid FULL JOIN asked USING (contact_id)
