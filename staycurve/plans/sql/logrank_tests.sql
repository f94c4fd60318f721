-- uses: cohort_members
-- Each comparison's test, plain and within sign-up months. The p-value is erfc(z): by its power
-- series for small z, and by its continued fraction otherwise.
WITH risk_sets AS (
    SELECT stratified, comparison,
           if(stratified, date_trunc('month', created_at), NULL) AS stratum,
           count(*) FILTER (in_a) AS ending_a,
           count(*) FILTER (NOT in_a) AS ending_b,
           count(*) FILTER (in_a AND event) AS d_a,
           count(*) FILTER (event) AS d,
           sum(count(*)) OVER later AS n,
           sum(count(*) FILTER (in_a)) OVER later / sum(count(*)) OVER later AS q
    FROM cohort_members, (VALUES (false), (true)) designs(stratified)
    WHERE time_us >= 0
    GROUP BY stratified, comparison, stratum, time_us
    WINDOW later AS (PARTITION BY stratified, comparison, stratum ORDER BY time_us DESC)
), sums AS (
    SELECT stratified,
           comparison,
           coalesce(sum(ending_a), 0)::BIGINT AS n_a,
           coalesce(sum(ending_b), 0)::BIGINT AS n_b,
           coalesce(sum(d_a), 0)::BIGINT AS observed_a,
           coalesce(sum(d * q), 0) AS expected_a,
           coalesce(sum(d * q * (1 - q) * (n - d) / (n - 1)) FILTER (n > 1), 0) AS variance_a,
           (observed_a - expected_a) ** 2 / nullif(variance_a, 0) AS chi_square,
           sqrt(chi_square / 2) AS z
    FROM (SELECT DISTINCT comparison, unnest([false, true]) AS stratified FROM cohort_rules)
    LEFT JOIN risk_sets USING (stratified, comparison)
    GROUP BY stratified, comparison
), tails AS (
    SELECT *,
           CASE WHEN z < 2
                THEN 1 - exp(-z * z)
                     * list_sum([z ** (2 * k + 1) / gamma(k + 1.5) FOR k IN range(80)])
                ELSE exp(-z * z) / sqrt(pi())
                     / list_reduce(range(200, 0, -1)::DOUBLE[], lambda rest, k: z + k / 2 / rest)
           END AS tail
    FROM sums
)
SELECT * EXCLUDE (z, tail),
       if(tail < 1e-300, 0, tail) AS p_value,
       coalesce(tail < 0.05, false) AS significant
FROM tails
