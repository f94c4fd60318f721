WITH gaps AS (
    SELECT restaurant_id,
           created_at AS silent_from,
           lead(created_at) OVER (PARTITION BY restaurant_id ORDER BY created_at) AS resumed_at
    FROM table_sessions
    WHERE restaurant_id IS NOT NULL AND created_at <= TIMESTAMP '2025-01-01'
)
SELECT *,
       date_sub('microsecond', silent_from, coalesce(resumed_at, TIMESTAMP '2025-01-01')) / 86400e6
           AS silent_days
FROM gaps
WHERE silent_days > 21
