SELECT id AS restaurant_id,
       fantasy_name,
       (has_clube IS TRUE)::INT AS has_club,
       (has_ifood IS TRUE)::INT AS has_ifood,
       (is_multistore IS TRUE OR is_multistore_child IS TRUE)::INT AS is_multistore_related,
       (has_nfce IS TRUE)::INT AS has_fiscal,
       (only_delivery IS TRUE)::INT AS only_delivery,
       (has_stone_pos IS TRUE)::INT AS has_stone,
       sessions_count,
       mrr::DOUBLE AS mrr,
       created_at,
       deleted_at,
       date_sub('microsecond', created_at, coalesce(deleted_at, TIMESTAMP '2025-01-01')) / 86400e6
           AS survival_days,
       (deleted_at IS NOT NULL)::INT AS is_deleted
FROM restaurants
