-- uses: recent_bills
SELECT restaurant_id, count(*) AS n_bills, sum(amount)::DECIMAL(28, 2) AS revenue
FROM recent_bills
GROUP BY ALL
