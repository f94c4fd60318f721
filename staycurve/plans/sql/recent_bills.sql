-- The bills of the last 30 days at restaurants that have not cancelled.
SELECT restaurant_id, bill.total_service_price AS amount
FROM table_sessions tab
JOIN individual_bills bill ON session_id = tab.id
WHERE created_at BETWEEN TIMESTAMP '2024-12-02' AND TIMESTAMP '2025-01-01'
  AND restaurant_id IN (SELECT id FROM restaurants WHERE deleted_at IS NULL)
