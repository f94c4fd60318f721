-- uses: censoring_survival
-- The Brier score of each grouping's own curves: at half days for segments, otherwise daily.
WITH span AS (
    SELECT min(time_us) AS shortest, max(time_us) AS longest FROM subjects
), grid AS (
    SELECT kind, member_of, shortest, longest,
           unnest(if(kind = 'segment', range(86400000000, 1500 * 86400000000, 43200000000),
                     range(shortest, longest, 86400000000))) AS grid_us
    FROM life_tables, span
    WHERE time_us = 0 AND kind NOT IN ('cohort', 'signup_month')
), predictions AS (
    SELECT grid.kind, grid.member_of, grid_us, own.survival AS s, overall.uncensored AS g
    FROM grid
    ASOF JOIN life_tables own
        ON own.kind = grid.kind AND own.member_of = grid.member_of AND grid_us >= own.time_us
    ASOF JOIN (SELECT * FROM life_tables WHERE kind = 'none') overall ON grid_us >= overall.time_us
    WHERE grid_us >= shortest AND grid_us < longest
)
SELECT kind,
       grid_us,
       avg(CASE WHEN time_us <= grid_us THEN s * s * weight
                WHEN g > 0 THEN (1 - s) * (1 - s) / g
                ELSE 0 END) AS brier
FROM subject_groups
JOIN censoring_survival USING (restaurant_id)
JOIN predictions USING (kind, member_of)
GROUP BY kind, grid_us
