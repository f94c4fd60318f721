-- uses: life_tables
SELECT restaurant_id,
       time_days,
       event,
       uncensored,
       if(event AND uncensored > 0, 1 / uncensored, 0) AS weight
FROM subjects JOIN life_tables USING (time_us)
WHERE kind = 'none'
