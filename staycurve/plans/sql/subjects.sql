-- uses: customers
SELECT * FROM customers WHERE time_us >= 0
