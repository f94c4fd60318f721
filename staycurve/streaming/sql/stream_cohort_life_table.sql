-- uses: cohort_members
WITH risk_sets AS (
    SELECT cohort,
           (time_us // 86400000000)::INT AS age_days,
           sum(count(*)) OVER (PARTITION BY cohort ORDER BY age_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (event) AS n_events,
           count(*) FILTER (NOT event) AS n_censored
    FROM cohort_members
    WHERE time_us >= 0
    GROUP BY cohort, age_days
)
SELECT *, product(1 - n_events / at_risk) OVER (PARTITION BY cohort ORDER BY age_days) AS survival
FROM risk_sets
