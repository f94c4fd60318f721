-- uses: customers, cohort_rules
SELECT comparison, cohort, in_a, restaurant_id, created_at, time_us, event
FROM customers
JOIN cohort_rules ON (has_club = club AND has_ifood = ifood AND is_multistore_related = multistore
                      AND only_delivery = delivery) IS NOT FALSE
