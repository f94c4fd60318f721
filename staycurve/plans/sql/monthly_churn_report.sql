-- uses: subjects
WITH lives AS (
    SELECT created_at, deleted_at, mrr FROM restaurants SEMI JOIN subjects ON restaurant_id = id
), months AS (
    SELECT unnest(range(date_trunc('month', min(created_at)), '2025-01-01', INTERVAL 1 MONTH)) AS start
    FROM lives
), marked AS (
    SELECT start,
           coalesce(mrr, 0) AS fee,
           created_at < start AND coalesce(deleted_at >= start, true) AS opens,
           date_trunc('month', created_at) = start AS joins,
           coalesce(date_trunc('month', deleted_at) = start, false) AS cancels,
           (opens OR joins) AND NOT cancels AS closes
    FROM months, lives
)
SELECT start::DATE AS month_start,
       count(*) FILTER (opens) AS n_opening,
       count(*) FILTER (joins) AS n_new,
       count(*) FILTER (cancels) AS n_cancelled,
       count(*) FILTER (closes) AS n_closing,
       sum(if(opens, fee, 0))::DECIMAL(28, 2) AS mrr_opening,
       sum(if(joins, fee, 0))::DECIMAL(28, 2) AS mrr_new,
       sum(if(cancels, fee, 0))::DECIMAL(28, 2) AS mrr_cancelled,
       sum(if(closes, fee, 0))::DECIMAL(28, 2) AS mrr_closing,
       count(*) FILTER (opens AND cancels) / nullif(n_opening, 0) AS churn_rate,
       sum(if(opens AND cancels, fee, 0))::DOUBLE / nullif(mrr_opening, 0) AS mrr_churn_rate
FROM marked
GROUP BY start
