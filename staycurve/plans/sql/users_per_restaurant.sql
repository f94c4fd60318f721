SELECT restaurant_id, count(*) AS total_users FROM restaurant_users GROUP BY ALL
