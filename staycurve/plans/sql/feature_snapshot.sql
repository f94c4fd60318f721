-- uses: feature_table
SELECT '1-1-2025AT0:0' AS snapshot, * REPLACE (nullif(fantasy_name, '') AS fantasy_name)
FROM feature_table
