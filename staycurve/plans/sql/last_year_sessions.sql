SELECT restaurant_id, total_service_price AS price
FROM table_sessions
WHERE restaurant_id IS NOT NULL
QUALIFY price >= 0
    AND created_at >= max(created_at) OVER (PARTITION BY restaurant_id) - to_years(1)
