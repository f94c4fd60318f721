-- uses: subjects
WITH lives AS (
    SELECT restaurant_id, created_at AS born, coalesce(deleted_at, '2025-01-01') AS ended, event
    FROM subjects
), tabs AS (
    SELECT restaurant_id, created_at AS opened, created_at + INTERVAL 21 DAY AS expired
    FROM table_sessions
    WHERE total_service_price > 0
), turns AS (
    SELECT restaurant_id, unnest([born, ended]) AS moment FROM lives
    UNION
    SELECT restaurant_id, unnest([opened, expired]) FROM tabs
), spans AS (
    SELECT event AND moment = ended AS is_event,
           date_sub('microsecond', moment, lead(moment, 1, moment) OVER life) AS lived_us,
           (SELECT count(*)
            FROM tabs
            WHERE tabs.restaurant_id = lives.restaurant_id AND opened <= moment AND moment < expired
           ) AS recent_sessions
    FROM lives JOIN turns USING (restaurant_id)
    WHERE moment BETWEEN born AND ended
    WINDOW life AS (PARTITION BY restaurant_id ORDER BY moment)
)
SELECT recent_sessions,
       sum(lived_us) / 86400e6 AS exposure_days,
       count(*) FILTER (is_event) AS n_events,
       365 * n_events / nullif(exposure_days, 0) AS yearly_rate
FROM spans
GROUP BY recent_sessions
HAVING exposure_days > 0 OR n_events > 0
