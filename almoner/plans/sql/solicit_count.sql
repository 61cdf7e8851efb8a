-- The size of the mailing.
-- uses: score_campaign
SELECT count(*) AS num_contacts, count(*) FILTER (solicit = 1) AS solicited, count(*) - count(solicit) AS undecided,
       coalesce(sum(score) FILTER (solicit = 1), 0) AS expected_revenue
FROM score_campaign
