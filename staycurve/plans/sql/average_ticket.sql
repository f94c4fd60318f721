-- uses: last_year_sessions
SELECT restaurant_id, avg(price) AS average_table_session FROM last_year_sessions GROUP BY ALL
