-- uses: lines_of_all_time=run_lines
SELECT * FROM lines_of_all_time WHERE run = 'new' OR arrived_at <= TIMESTAMP '2024-10-31 09:00:00'
