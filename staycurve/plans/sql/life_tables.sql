-- uses: subject_groups
WITH counts AS (
    SELECT kind, member_of, time_us,
           count(*) FILTER (event) AS n_events,
           count(*) FILTER (NOT event) AS n_censored
    FROM (SELECT kind, member_of, time_us, event FROM subject_groups
          UNION ALL
          SELECT DISTINCT kind, member_of, 0, NULL::BOOLEAN FROM subject_groups)
    GROUP BY ALL
), risk_sets AS (
    SELECT *,
           sum(n_events + n_censored)
               OVER (PARTITION BY kind, member_of ORDER BY time_us DESC)::BIGINT AS at_risk
    FROM counts
)
SELECT *,
       time_us / 86400e6 AS time_days,
       product(1 - n_events / at_risk) OVER so_far AS survival,
       sum(n_events / at_risk) OVER so_far AS cumulative_hazard,
       product(if(n_censored = 0, 1, 1 - n_censored / (at_risk - n_events))) OVER so_far
           AS uncensored
FROM risk_sets
WINDOW so_far AS (PARTITION BY kind, member_of ORDER BY time_us)
