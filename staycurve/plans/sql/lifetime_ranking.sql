-- uses: restaurant_features
SELECT restaurant_id,
       fantasy_name,
       survival_days,
       row_number() OVER (ORDER BY survival_days DESC NULLS FIRST, restaurant_id) AS place
FROM restaurant_features
