-- Ten years of a Markov chain over donor states.
-- uses: distinct_gifts
WITH RECURSIVE years AS (
    SELECT contact_id, year(act_date) AS calendar_year, sum(amount) AS total
    FROM distinct_gifts WHERE year(act_date) <= 2017 GROUP BY ALL
), lives AS (
    SELECT contact_id, min(calendar_year) AS first_year, unnest(range(min(calendar_year), 2018)) AS calendar_year
    FROM years GROUP BY contact_id
), states AS (
    SELECT contact_id, calendar_year, coalesce(total, 0) AS total,
           calendar_year - max(years.calendar_year) OVER (PARTITION BY contact_id ORDER BY calendar_year) AS silence,
           if(calendar_year = first_year, 'new', coalesce(['active', 'warm', 'cold'][silence + 1], 'lost'))
               AS donor_state
    FROM lives LEFT JOIN years USING (contact_id, calendar_year)
), chances AS (
    SELECT this.donor_state, next.donor_state AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY this.donor_state) AS chance
    FROM states this JOIN states next
        ON next.contact_id = this.contact_id AND next.calendar_year = this.calendar_year + 1
    GROUP BY this.donor_state, next.donor_state
), base AS (
    SELECT donor_state, count(*)::DOUBLE AS size, avg(total) AS mean_total
    FROM states WHERE calendar_year = 2017 GROUP BY ALL
), projected AS (
    SELECT 2017 AS calendar_year, donor_state, size FROM base
    UNION ALL
    SELECT calendar_year + 1, coalesce(next_state, donor_state), sum(size * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (donor_state) WHERE calendar_year < 2027 GROUP BY ALL
), wanted AS (
    SELECT range::INTEGER AS calendar_year, unnest(['active', 'warm', 'cold', 'lost']) AS donor_state
    FROM range(2018, 2028)
)
SELECT calendar_year, donor_state, coalesce(projected.size, 0) AS expected_contacts,
       expected_contacts * coalesce(mean_total, 0) AS expected_revenue
FROM wanted LEFT JOIN projected USING (calendar_year, donor_state) LEFT JOIN base USING (donor_state)
