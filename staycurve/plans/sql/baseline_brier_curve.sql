-- uses: group_model_brier
SELECT half_days / 2 AS time_days, brier
FROM range(2, 3000) grid(half_days)
LEFT JOIN group_model_brier ON kind = 'segment' AND grid_us = half_days * 43200000000
