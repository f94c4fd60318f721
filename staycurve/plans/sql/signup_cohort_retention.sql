-- uses: life_tables
WITH ages AS (
    SELECT kind, member_of, unnest(generate_series(0, max(time_us) // 86400000000, 30)) AS age
    FROM life_tables
    WHERE kind = 'signup_month'
    GROUP BY kind, member_of
)
SELECT member_of::DATE AS signup_month,
       age::INT AS age_days,
       max(at_risk) AS n_subjects,
       max(at_risk) FILTER (time_us >= age * 86400000000) AS at_risk,
       min(survival) FILTER (time_us <= age * 86400000000) AS survival
FROM ages JOIN life_tables USING (kind, member_of)
GROUP BY member_of, age
