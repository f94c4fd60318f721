-- uses: monthly_segment_curves
WITH points AS (
    SELECT restaurant_id,
           fantasy_name,
           concat(has_club, has_ifood, is_multistore_related, has_fiscal, only_delivery) AS segment,
           unnest(generate_series(0, 1500, 30)) AS age
    FROM restaurant_features
)
SELECT restaurant_id,
       points.fantasy_name,
       age::INT AS time_days,
       coalesce(survival, 1) AS survival,
       coalesce(survival_days, 0) AS observed_days,
       CASE event WHEN true THEN 'Sim' WHEN false THEN 'Não' ELSE '' END AS deleted
FROM points
LEFT JOIN monthly_segment_curves USING (segment, age)
LEFT JOIN subjects USING (restaurant_id)
