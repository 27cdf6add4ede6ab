-- uses: campaign_control
SELECT DISTINCT dday FROM campaign_control WHERE dday IS NOT NULL
