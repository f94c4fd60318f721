WITH weeks AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-12-04', '2025-01-01', INTERVAL 7 DAY)) AS moment
), billed AS (
    SELECT moment, restaurant_id, count(*) AS n, sum(b.total_service_price) AS amount
    FROM weeks, table_sessions s JOIN individual_bills b ON session_id = s.id
    WHERE created_at BETWEEN moment - INTERVAL 30 DAY AND moment
    GROUP BY ALL
), latest AS (
    SELECT moment, restaurant_id, max(created_at) AS last_created_at
    FROM weeks, table_sessions
    WHERE created_at <= moment
    GROUP BY ALL
), active AS (
    SELECT moment, id AS restaurant_id, created_at
    FROM weeks, restaurants
    WHERE created_at <= moment AND coalesce(deleted_at > moment, true)
)
SELECT moment::DATE AS as_of,
       restaurant_id,
       date_sub('microsecond', created_at, moment) / 86400e6 AS age_days,
       coalesce(n, 0) AS n_bills,
       amount::DECIMAL(28, 2) AS revenue,
       last_created_at,
       coalesce(last_created_at < moment - INTERVAL 21 DAY, false) AS silent
FROM active
LEFT JOIN billed USING (moment, restaurant_id)
LEFT JOIN latest USING (moment, restaurant_id)
