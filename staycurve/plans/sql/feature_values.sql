-- uses: feature_table
-- One row per feature row and model feature, nulls included.
SELECT *
FROM (SELECT * EXCLUDE (fantasy_name, has_stone, created_at, deleted_at) FROM feature_table)
UNPIVOT INCLUDE NULLS (
    x FOR feature IN (COLUMNS(* EXCLUDE (restaurant_id, survival_days, is_deleted)))
)
