-- uses: feature_values
SELECT * REPLACE (coalesce(x, avg(x) OVER (PARTITION BY feature)) AS x)
FROM feature_values
WHERE survival_days >= 0
