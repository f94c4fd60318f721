-- uses: subjects, cohort_members
-- Every subject once for each way of grouping, with the group that it is in.
SELECT 'cohort' AS kind, cohort AS member_of, restaurant_id, time_us, event
FROM cohort_members
WHERE time_us >= 0
UNION ALL BY NAME
SELECT *
FROM (
    SELECT restaurant_id, time_us, event, segment,
           '' AS "none",
           strftime(created_at, '%Y-%m-01') AS signup_month,
           COLUMNS('^(has_.*|is_multistore_related|only_delivery)$')::VARCHAR
    FROM subjects
)
UNPIVOT (member_of FOR kind IN (COLUMNS(* EXCLUDE (restaurant_id, time_us, event))))
