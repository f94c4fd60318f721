-- uses: filled_values
WITH candidates AS (
    SELECT DISTINCT feature, sorted[ceil(k * len(sorted) / 32)::BIGINT] AS threshold
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM filled_values GROUP BY feature),
         range(1, 32) parts(k)
), risk_sets AS (
    SELECT feature, threshold,
           count(*) AS ending,
           sum(goes_left) AS ending_left,
           sum(is_deleted) AS d,
           sum(is_deleted * goes_left) AS d_left,
           sum(count(*)) OVER later AS n,
           sum(sum(goes_left)) OVER later / sum(count(*)) OVER later AS q
    FROM (
        SELECT *, (x <= threshold + 1e-9 * greatest(1, abs(threshold)))::INT AS goes_left
        FROM filled_values JOIN candidates USING (feature)
    )
    GROUP BY feature, threshold, survival_days
    WINDOW later AS (PARTITION BY feature, threshold ORDER BY survival_days DESC)
), allowed AS (
    SELECT feature, threshold,
           sum(d * q * (1 - q) * (n - d) / (n - 1)) FILTER (n > 1) AS spread,
           abs(sum(d_left - d * q)) / sqrt(spread) AS score,
           sum(ending_left)::BIGINT AS n_left,
           sum(ending - ending_left)::BIGINT AS n_right
    FROM risk_sets
    GROUP BY feature, threshold
    HAVING least(n_left, n_right) >= 3 AND spread > 0
), best AS (
    SELECT DISTINCT ON (feature) *
    FROM allowed
    QUALIFY score >= max(score) OVER (PARTITION BY feature) - 1e-9
    ORDER BY feature, threshold
)
SELECT feature, threshold, score, n_left, n_right
FROM (SELECT DISTINCT feature FROM feature_values) LEFT JOIN best USING (feature)
