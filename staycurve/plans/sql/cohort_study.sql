-- uses: logrank_tests
SELECT * EXCLUDE (stratified) FROM logrank_tests WHERE NOT stratified
