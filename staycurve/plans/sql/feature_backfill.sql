WITH live AS (
    SELECT as_of, id AS restaurant_id
    FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) m(as_of)
    JOIN restaurants ON created_at <= as_of AND coalesce(deleted_at > as_of, true)
    WHERE id NOT IN (SELECT restaurant_id FROM ignored_restaurants)
), seen AS (
    SELECT live.*,
           total_service_price AS price,
           created_at,
           max(created_at) OVER (PARTITION BY as_of, live.restaurant_id) AS anchor
    FROM live
    LEFT JOIN table_sessions s ON s.restaurant_id = live.restaurant_id AND created_at <= as_of
), aged AS (
    SELECT *, if(price > 0, anchor - INTERVAL 3 HOUR - created_at, NULL) AS age FROM seen
)
SELECT as_of::DATE AS as_of,
       restaurant_id,
       sum(price * (age BETWEEN to_days(0) AND to_days(7))::INT)::DOUBLE AS soma_ult_sem,
       sum(price * (age BETWEEN to_days(7) AND to_days(14))::INT)::DOUBLE AS soma_sem_anterior,
       sum(price * (age BETWEEN to_days(14) AND to_days(21))::INT)::DOUBLE AS soma_2_sem_anteriores,
       list_var_pop([soma_ult_sem, soma_sem_anterior, soma_2_sem_anteriores]) AS variance_x,
       sqrt(variance_x) AS std_dev_x,
       sum((age BETWEEN to_days(0) AND to_days(7))::INT)::BIGINT AS comandas_ult_sem,
       sum((age BETWEEN to_days(7) AND to_days(14))::INT)::BIGINT AS comandas_sem_anterior,
       sum((age BETWEEN to_days(14) AND to_days(21))::INT)::BIGINT AS comandas_2_sem_anteriores,
       list_var_pop([comandas_ult_sem, comandas_sem_anterior, comandas_2_sem_anteriores])
           AS variance_y,
       sqrt(variance_y) AS std_dev_y,
       avg(price) FILTER (price >= 0 AND created_at >= anchor - to_years(1))
           AS average_table_session
FROM aged
GROUP BY aged.as_of, restaurant_id
