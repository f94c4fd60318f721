-- uses: feature_values
WITH known AS (
    SELECT * FROM feature_values WHERE survival_days >= 0
), pairs AS (
    SELECT feature,
           count(*) AS comparable,
           avg(if(abs(i.x - j.x) <= 1e-8, 0.5, (i.x > j.x)::INT)) AS c_index
    FROM known i JOIN known j USING (feature)
    WHERE i.is_deleted = 1 AND i.x IS NOT NULL AND j.x IS NOT NULL
      AND (j.survival_days > i.survival_days
           OR j.survival_days = i.survival_days AND j.is_deleted = 0)
    GROUP BY feature
)
SELECT feature, count(x) AS n_rows, coalesce(pairs.comparable, 0) AS comparable, c_index
FROM known LEFT JOIN pairs USING (feature)
GROUP BY feature, pairs.comparable, c_index
