WITH per_session AS (
    SELECT restaurant_id,
           count(session_id) > 0 AS is_billed,
           coalesce(tab.total_service_price, 0) AS price,
           coalesce(sum(bill.total_service_price), 0) AS billed
    FROM table_sessions tab
    LEFT JOIN individual_bills bill ON session_id = id
    WHERE restaurant_id IS NOT NULL
    GROUP BY id, restaurant_id, price
)
SELECT restaurant_id,
       count(*) AS n_sessions,
       count(*) FILTER (is_billed) AS billed_sessions,
       count(*) FILTER (is_billed AND price <> billed) AS mismatched_sessions,
       coalesce(sum(price) FILTER (is_billed), 0)::DECIMAL(28, 2) AS session_total,
       sum(billed)::DECIMAL(28, 2) AS bill_total
FROM per_session
GROUP BY ALL
