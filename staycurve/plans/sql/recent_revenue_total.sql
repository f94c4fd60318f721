-- uses: recent_bills
SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue FROM recent_bills
