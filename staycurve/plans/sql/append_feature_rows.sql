-- uses: restaurant_features, scoring_file_ingest
SELECT * FROM restaurant_features
UNION ALL BY NAME
SELECT * EXCLUDE (line_id) FROM scoring_file_ingest
