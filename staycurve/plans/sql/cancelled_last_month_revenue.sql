SELECT restaurant_id, deleted_at, sum(bill.total_service_price)::DECIMAL(28, 2) AS revenue
FROM restaurants account
JOIN table_sessions tab ON restaurant_id = account.id
JOIN individual_bills bill ON session_id = tab.id
WHERE tab.created_at BETWEEN deleted_at - to_days(30) AND deleted_at
GROUP BY ALL
