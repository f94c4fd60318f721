-- uses: group_model_brier
SELECT model, count(brier) AS grid_points, avg(brier) AS mean_brier
FROM unnest(['none', 'has_club', 'has_ifood', 'is_multistore_related', 'has_fiscal',
             'only_delivery', 'has_stone']) models(model)
LEFT JOIN group_model_brier ON kind = model
GROUP BY model
