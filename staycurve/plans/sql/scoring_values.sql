-- uses: scoring_file_ingest
-- One row per valid line and model feature, nulls included.
SELECT *
FROM (
    SELECT * EXCLUDE (fantasy_name, has_stone, created_at, deleted_at, survival_days, is_deleted)
    FROM scoring_file_ingest
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (line_id, restaurant_id))))
