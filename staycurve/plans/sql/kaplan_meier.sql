-- uses: life_tables
SELECT time_us, time_days, at_risk, n_events, n_censored, survival
FROM life_tables
WHERE kind = 'none'
