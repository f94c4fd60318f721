-- uses: restaurant_features, users_per_restaurant, weekly_revenue, weekly_sessions, average_ticket
SELECT *
FROM restaurant_features
JOIN users_per_restaurant USING (restaurant_id)
FULL JOIN weekly_revenue USING (restaurant_id)
FULL JOIN weekly_sessions USING (restaurant_id)
FULL JOIN average_ticket USING (restaurant_id)
WHERE restaurant_id NOT IN (SELECT restaurant_id FROM ignored_restaurants)
