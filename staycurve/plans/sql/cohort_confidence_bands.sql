-- uses: cohort_survival_curves
WITH points AS (
    SELECT cohort,
           age::DOUBLE AS time_days,
           coalesce(max(c.at_risk) FILTER (c.time_days >= age), 0) AS at_risk,
           min(c.survival) FILTER (c.time_days <= age) AS survival,
           sum(n_events / c.at_risk / (c.at_risk - n_events)) FILTER (c.time_days <= age)
               AS greenwood
    FROM cohort_survival_curves c, generate_series(0, 1500, 30) grid(age)
    GROUP BY cohort, age
), scaled AS (
    SELECT *,
           if(survival IN (0, 1), NULL, -ln(survival)) AS hazard,
           1.959963984540054 * sqrt(greenwood) / hazard AS margin
    FROM points
)
SELECT * EXCLUDE (greenwood, hazard, margin),
       coalesce(exp(-exp(ln(hazard) + margin)), survival) AS lower,
       coalesce(exp(-exp(ln(hazard) - margin)), survival) AS upper
FROM scaled
