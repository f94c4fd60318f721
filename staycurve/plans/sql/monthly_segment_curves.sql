-- uses: segment_curves
SELECT segment, age, min(survival) AS survival
FROM segment_curves JOIN generate_series(0, 1500, 30) grid(age) ON time_us <= age * 86400000000
GROUP BY ALL
