-- uses: segment_curves
SELECT segment,
       max(at_risk) AS n_subjects,
       sum(n_events)::BIGINT AS n_events,
       min(time_days) FILTER (survival <= 0.5 + 1e-10) AS median_days,
       1500 - sum(fall * greatest(1500 - time_days, 0)) AS restricted_mean_days
FROM (
    SELECT *, lag(survival, 1, 1) OVER (PARTITION BY segment ORDER BY time_us) - survival AS fall
    FROM segment_curves
)
GROUP BY segment
