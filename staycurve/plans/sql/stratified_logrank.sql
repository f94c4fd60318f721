-- uses: logrank_tests
SELECT * EXCLUDE (stratified, n_a, n_b) FROM logrank_tests WHERE stratified
