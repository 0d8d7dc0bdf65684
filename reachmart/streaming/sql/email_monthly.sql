SELECT * EXCLUDE (campaign_monthly_id) FROM campaign_monthly
