-- uses: run_catalogue
SELECT * EXCLUDE (run) FROM run_catalogue
