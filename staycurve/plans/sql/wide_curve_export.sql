-- uses: monthly_segment_curves
SELECT restaurant_id,
       fantasy_name,
       printf('Day_%.7f', age::DOUBLE) AS label,
       age::DOUBLE AS time_days,
       survival
FROM subjects JOIN monthly_segment_curves USING (segment)
