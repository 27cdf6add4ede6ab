-- uses: run_penalised
SELECT * EXCLUDE (run) FROM run_penalised
