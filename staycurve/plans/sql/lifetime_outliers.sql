-- uses: lifetime_fences
SELECT restaurant_id, fantasy_name, survival_days, if(is_deleted = 1, 'Sim', 'Não') AS deleted
FROM feature_table
JOIN lifetime_fences ON survival_days NOT BETWEEN lower_fence AND upper_fence
