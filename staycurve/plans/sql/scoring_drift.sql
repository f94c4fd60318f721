-- uses: scoring_values, training_figures
SELECT feature,
       mean AS train_mean,
       scale AS train_scale,
       count(x) AS n_values,
       count(*) - count(x) AS missing,
       avg(x) AS scoring_mean,
       (avg(x) - mean) / scale AS shift
FROM scoring_values LEFT JOIN training_figures USING (feature)
GROUP BY feature, mean, scale
