-- uses: feature_values
SELECT feature, count(*) - count(x) AS missing, count(*) AS n_rows FROM feature_values GROUP BY ALL
