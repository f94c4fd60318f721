-- uses: feature_table
SELECT count(*) AS n_rows,
       quantile_cont(lifetime, 0.25) AS q1,
       quantile_cont(lifetime, 0.5) AS median,
       quantile_cont(lifetime, 0.75) AS q3,
       avg(lifetime) AS mean,
       q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT coalesce(survival_days, 0) AS lifetime FROM feature_table)
