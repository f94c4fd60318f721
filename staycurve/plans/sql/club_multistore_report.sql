-- uses: customers
SELECT restaurant_id,
       fantasy_name,
       survival_days,
       if(event, 'Sim', 'Não') AS deleted,
       'Sim' AS multistore,
       'Sim' AS club
FROM customers
WHERE has_club = 1 AND is_multistore_related = 1
