-- uses: cohort_survival_curves
SELECT cohort,
       half_days / 2 AS time_days,
       coalesce(max(at_risk) FILTER (time_us >= half_days * 43200000000), 0) AS at_risk,
       min(survival) FILTER (time_us <= half_days * 43200000000) AS survival
FROM cohort_survival_curves, range(2, 3000) grid(half_days)
GROUP BY cohort, half_days
