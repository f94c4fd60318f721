-- The paid sessions of known restaurants, with how long before the end of the ranges they lie.
SELECT restaurant_id,
       total_service_price AS price,
       max(created_at) OVER (PARTITION BY restaurant_id) - INTERVAL 3 HOUR - created_at AS age
FROM table_sessions
WHERE restaurant_id IN (SELECT id FROM restaurants)
QUALIFY price > 0
