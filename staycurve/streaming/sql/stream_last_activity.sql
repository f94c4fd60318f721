SELECT restaurant_id, max(created_at) AS last_created_at, count(*) AS n_sessions
FROM table_sessions
WHERE restaurant_id IS NOT NULL
GROUP BY ALL
