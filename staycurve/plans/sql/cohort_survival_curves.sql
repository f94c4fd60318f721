-- uses: life_tables
SELECT member_of AS cohort, time_us, time_days, at_risk, n_events, n_censored, survival
FROM life_tables
WHERE kind = 'cohort'
