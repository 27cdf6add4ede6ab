-- uses: run_variants
SELECT * EXCLUDE (run) FROM run_variants
