-- uses: default_run=report_runs
SELECT * REPLACE (
    'mixed@staff.example' AS user_email,
    TIMESTAMP '2024-11-01 11:30:00' AS moment,
    true AS exclude_unsold
)
FROM default_run
