-- uses: counted_deliveries=latest_deliveries, reported_tiers=first_tiers, run_report
SELECT DISTINCT * EXCLUDE (run) FROM run_report
