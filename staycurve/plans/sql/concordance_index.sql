-- uses: subjects
SELECT count(gap) AS comparable,
       count(*) FILTER (gap > 0) AS concordant,
       count(*) FILTER (gap < 0) AS discordant,
       count(*) FILTER (gap = 0) AS tied,
       (concordant + tied / 2) / nullif(comparable, 0) AS c_index
FROM (
    SELECT j.sessions_count::HUGEINT - i.sessions_count AS gap
    FROM subjects i
    JOIN subjects j ON i.event AND (j.time_us > i.time_us OR j.time_us = i.time_us AND NOT j.event)
)
