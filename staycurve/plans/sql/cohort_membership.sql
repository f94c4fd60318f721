-- uses: cohort_members
SELECT cohort, restaurant_id, fantasy_name, survival_days, is_deleted
FROM cohort_members JOIN customers USING (restaurant_id)
