-- uses: run_unsold
SELECT * EXCLUDE (run) FROM run_unsold
