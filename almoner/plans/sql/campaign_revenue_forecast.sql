-- Each campaign's revenue so far, scaled up by the share that its predecessors had booked at the same age.
WITH gifts AS (SELECT DISTINCT * FROM acts WHERE upper(act_type_id) = 'DO' AND amount > 0),
ages AS (
    SELECT campaign_id, launch_date, unnest(range(61))::INT AS age_days FROM campaigns WHERE launch_date IS NOT NULL
), curves AS (
    SELECT ages.*, coalesce(sum(amount), 0) AS booked
    FROM ages LEFT JOIN gifts
      ON gifts.campaign_id = ages.campaign_id AND booked_at::DATE BETWEEN launch_date AND launch_date + age_days
    GROUP BY ALL
), finals AS (SELECT *, max(booked) OVER (PARTITION BY campaign_id) AS at_60 FROM curves)
SELECT campaign_id, age_days, booked AS booked_revenue, expected_share,
       booked / nullif(expected_share, 0) AS forecast_revenue,
       CASE WHEN launch_date + 60 <= DATE '2018-06-25' THEN at_60 END AS final_revenue
FROM (
    SELECT *, (
        SELECT sum(earlier.booked) / nullif(sum(earlier.at_60), 0) FROM finals AS earlier
        WHERE earlier.age_days = own.age_days AND earlier.launch_date + 60 < own.launch_date
    ) AS expected_share
    FROM finals AS own
)
WHERE launch_date + age_days <= DATE '2018-06-25'
