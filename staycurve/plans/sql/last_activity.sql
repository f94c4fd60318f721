SELECT restaurant_id, max(created_at) AS last_created_at FROM table_sessions GROUP BY ALL
