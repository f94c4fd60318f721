-- uses: scoring_values, training_figures
SELECT *
FROM (
    SELECT line_id, restaurant_id, feature, (coalesce(x, mean) - mean) / scale AS z
    FROM scoring_values LEFT JOIN training_figures USING (feature)
)
PIVOT (any_value(z) FOR feature IN (
    -- The model features, in table order.
    'has_club', 'has_ifood', 'is_multistore_related', 'has_fiscal', 'only_delivery',
    'sessions_count', 'mrr', 'total_users',
    'soma_ult_sem', 'soma_sem_anterior', 'soma_2_sem_anteriores', 'variance_x', 'std_dev_x',
    'comandas_ult_sem', 'comandas_sem_anterior', 'comandas_2_sem_anteriores', 'variance_y',
    'std_dev_y', 'average_table_session'
))
