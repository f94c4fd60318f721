-- uses: segment_curves
SELECT segment, time_us, time_days, at_risk, n_events, cumulative_hazard
FROM segment_curves
WHERE n_events > 0
