-- uses: lifetime_outliers
WITH fenced AS (
    SELECT coalesce(survival_days, 0) AS lifetime
    FROM feature_table
    JOIN lifetime_fences ON coalesce(survival_days, 0) BETWEEN lower_fence AND upper_fence
)
SELECT *,
       (SELECT min(lifetime) FROM fenced) AS lower_whisker,
       (SELECT max(lifetime) FROM fenced) AS upper_whisker,
       (SELECT count(*) FROM lifetime_outliers) AS outliers,
       (SELECT avg(survival_days) FROM lifetime_outliers) AS outlier_mean_days,
       (SELECT avg(survival_days) / 365 FROM lifetime_outliers) AS outlier_mean_years
FROM lifetime_fences
