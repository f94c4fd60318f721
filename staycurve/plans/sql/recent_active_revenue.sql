-- uses: recent_bills
SELECT restaurant_id, sum(amount)::DECIMAL(28, 2) AS revenue FROM recent_bills GROUP BY ALL
