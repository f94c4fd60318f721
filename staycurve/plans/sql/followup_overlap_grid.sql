-- uses: cohort_members
WITH arms AS (
    SELECT comparison, min(time_us) AS shortest, max(time_us) AS longest
    FROM cohort_members
    WHERE time_us >= 0
    GROUP BY comparison, in_a
), grid AS (
    SELECT comparison,
           max(shortest) AS start_us,
           unnest(range(max(shortest), min(longest), 86400000000)) AS grid_us
    FROM arms
    GROUP BY comparison
    HAVING count(*) = 2
)
SELECT comparison,
       ((grid_us - start_us) // 86400000000)::INT AS step,
       grid_us / 86400e6 AS time_days,
       count(*) FILTER (in_a) AS at_risk_a,
       count(*) FILTER (NOT in_a) AS at_risk_b
FROM grid JOIN cohort_members USING (comparison)
WHERE time_us >= grid_us
GROUP BY comparison, start_us, grid_us
