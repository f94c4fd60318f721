-- uses: weekly_revenue, weekly_sessions, average_ticket
SELECT *
FROM weekly_revenue
FULL JOIN weekly_sessions USING (restaurant_id)
FULL JOIN average_ticket USING (restaurant_id)
