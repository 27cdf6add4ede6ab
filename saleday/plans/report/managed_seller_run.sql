-- uses: default_run=report_runs
SELECT * REPLACE (
    DATE '2024-10-10' AS campaign_date, ['LT', 'MT-A', 'CB-1'] AS seller_types, [1] AS managed_flags
)
FROM default_run
