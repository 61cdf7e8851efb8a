-- Response by fifths of recency, frequency and gift size.
-- uses: donor_features
WITH fifths AS (
    SELECT will_donate, final_amount, count(*) OVER () AS n,
           (1 + 5 * (rank() OVER (ORDER BY round(years_since_latest_donation, 9)) - 1) // n)::INTEGER AS recency_fifth,
           (1 + 5 * (rank() OVER (ORDER BY num_donations) - 1) // n)::INTEGER AS frequency_fifth,
           (1 + 5 * (rank() OVER (ORDER BY round(average_do_amount, 9)) - 1) // n)::INTEGER AS amount_fifth
    FROM donor_features WHERE calibration = 1 AND num_donations > 0
)
SELECT recency_fifth, frequency_fifth, amount_fifth, count(*) AS num_contacts,
       count(*) FILTER (will_donate = 1) AS responders, round(sum(final_amount), 2) AS revenue,
       revenue >= 2 * num_contacts AS covers_cost
FROM fifths GROUP BY recency_fifth, frequency_fifth, amount_fifth
