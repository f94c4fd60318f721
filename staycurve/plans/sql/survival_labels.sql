-- uses: feature_table
SELECT restaurant_id,
       is_deleted = 1 AS event,
       survival_days AS time_days,
       CASE WHEN is_deleted IS NULL THEN 'no_account'
            WHEN survival_days IS NULL THEN 'no_start'
            WHEN survival_days < 0 THEN 'negative'
            ELSE 'usable' END AS status
FROM feature_table
