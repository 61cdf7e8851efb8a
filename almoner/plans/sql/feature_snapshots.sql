-- The main features as known on 25 June of 2013 to 2017.
WITH events AS (
    SELECT contact_id, act_date AS day, booked_at::DATE AS recorded, upper(act_type_id) = 'DO' AS is_one_off, amount,
           false AS is_action
    FROM acts
    UNION ALL
    SELECT contact_id, action_date, logged_at::DATE, false, NULL, true FROM actions
), dated AS (
    SELECT *, make_date(as_of_year, 6, 25) AS as_of_date, day <= as_of_date AND recorded <= as_of_date AS is_known
    FROM (SELECT *, unnest(range(2013, 2018)) AS as_of_year FROM events)
)
SELECT as_of_date, contact_id,
       coalesce(min(as_of_date - day) FILTER (is_known AND is_one_off) / 365, 0) AS years_since_latest_donation,
       coalesce(max(as_of_date - day) FILTER (is_known AND is_one_off) / 365, 0) AS years_since_first_donation_ever,
       count(amount) FILTER (is_known AND is_one_off) AS num_donations,
       coalesce(avg(amount) FILTER (is_known AND is_one_off), 0) AS average_do_amount,
       count(*) FILTER (is_known AND is_action) AS num_solicitations,
       coalesce(num_donations / nullif(num_solicitations, 0), 0) AS conversion_rate,
       coalesce(sum(amount) FILTER (is_one_off AND amount > 0 AND day - as_of_date BETWEEN 1 AND 60), 0) AS next_amount
FROM dated GROUP BY as_of_date, contact_id HAVING bool_or(is_known)
