-- uses: feature_values
WITH boxed AS (
    SELECT *,
           quantile_cont(x, 0.25) OVER side AS q1,
           quantile_cont(x, 0.5) OVER side AS median,
           quantile_cont(x, 0.75) OVER side AS q3
    FROM feature_values
    WHERE survival_days >= 0 AND x IS NOT NULL
    WINDOW side AS (PARTITION BY feature, is_deleted)
)
SELECT feature,
       is_deleted,
       count(*) AS n_values,
       avg(x) AS mean,
       q1,
       median,
       q3,
       count(*) FILTER (greatest(q1 - x, x - q3) - 1.5 * (q3 - q1) > 1e-7) AS outliers
FROM boxed
GROUP BY feature, is_deleted, q1, median, q3
