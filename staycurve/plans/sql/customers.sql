-- uses: restaurant_features
-- The accounts that have a login and are not ignored.
SELECT *,
       date_sub('microsecond', created_at, coalesce(deleted_at, TIMESTAMP '2025-01-01')) AS time_us,
       is_deleted = 1 AS event,
       concat(has_club, has_ifood, is_multistore_related, has_fiscal, only_delivery) AS segment
FROM restaurant_features
SEMI JOIN restaurant_users USING (restaurant_id)
ANTI JOIN ignored_restaurants USING (restaurant_id)
