SELECT restaurant_id,
       (created_at - INTERVAL 3 HOUR)::DATE AS business_day,
       count(*) AS n_sessions,
       sum(total_service_price)::DECIMAL(28, 2) AS revenue
FROM table_sessions
WHERE restaurant_id IS NOT NULL AND created_at IS NOT NULL AND total_service_price > 0
GROUP BY ALL
