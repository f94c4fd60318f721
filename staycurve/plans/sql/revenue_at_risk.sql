-- uses: segment_curves
SELECT restaurant_id,
       s.segment,
       survival_days AS age_days,
       1 - coalesce(product(1 - n_events / at_risk), 1) AS churn_probability,
       mrr * churn_probability AS mrr_at_risk
FROM subjects s
LEFT JOIN segment_curves c
    ON c.segment = s.segment AND c.time_us - s.time_us BETWEEN 1 AND 210 * 86400000000
WHERE NOT event
GROUP BY restaurant_id, s.segment, survival_days, mrr
