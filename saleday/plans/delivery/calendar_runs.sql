-- uses: default_run=report_runs, campaign_control
SELECT r.* REPLACE (c.campaign_date AS run, c.campaign_date AS campaign_date)
FROM default_run r
JOIN campaign_control c ON NOT is_ambiguous
