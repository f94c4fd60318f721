-- uses: filled_values
SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM filled_values
GROUP BY ALL
