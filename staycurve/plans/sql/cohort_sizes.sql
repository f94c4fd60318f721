-- uses: cohort_members
SELECT cohort,
       count(restaurant_id) AS n_members,
       count(*) FILTER (time_us >= 0) AS n_subjects,
       count(*) FILTER (time_us >= 0 AND event) AS n_events
FROM cohort_rules LEFT JOIN cohort_members USING (cohort)
GROUP BY cohort
