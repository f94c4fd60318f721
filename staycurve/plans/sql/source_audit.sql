WITH counts AS (
    SELECT 'restaurants' AS source_table,
           count(*) AS total_rows,
           count(*) FILTER (created_at IS NULL) AS null_time,
           count(*) FILTER (deleted_at < created_at) AS deleted_before_created,
           count(*) FILTER ((id IN (SELECT restaurant_id FROM restaurant_users)) IS NOT TRUE)
               AS no_users,
           count(*) FILTER ((id IN (SELECT restaurant_id FROM table_sessions)) IS NOT TRUE)
               AS no_sessions
    FROM restaurants
    UNION ALL BY NAME
    SELECT 'restaurant_users' AS source_table,
           count(*) AS total_rows,
           count(*) - count(restaurant_id) AS null_restaurant,
           count(restaurant_id) FILTER (restaurant_id NOT IN (SELECT id FROM restaurants))
               AS unknown_restaurant
    FROM restaurant_users
    UNION ALL BY NAME
    SELECT 'table_sessions' AS source_table,
           count(*) AS total_rows,
           count(*) - count(restaurant_id) AS null_restaurant,
           count(restaurant_id) FILTER (restaurant_id NOT IN (SELECT id FROM restaurants))
               AS unknown_restaurant,
           count(*) - count(created_at) AS null_time,
           count(*) FILTER (created_at > TIMESTAMP '2025-01-01') AS future_time,
           count(*) - count(total_service_price) AS null_price,
           count(*) FILTER (total_service_price < 0) AS negative_price
    FROM table_sessions
    UNION ALL BY NAME
    SELECT 'individual_bills' AS source_table,
           count(*) AS total_rows,
           count(*) - count(session_id) AS null_session,
           count(session_id) FILTER (session_id NOT IN (SELECT id FROM table_sessions))
               AS unknown_session,
           count(*) - count(total_service_price) AS null_price,
           count(*) FILTER (total_service_price < 0) AS negative_price
    FROM individual_bills
)
SELECT source_table, problem, bad_rows, total_rows
FROM counts UNPIVOT (bad_rows FOR problem IN (COLUMNS(* EXCLUDE (source_table, total_rows))))
