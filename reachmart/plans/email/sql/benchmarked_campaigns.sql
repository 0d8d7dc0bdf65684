-- The rate benchmarks without their estimates.
SELECT campaign_id, user_id, month_start_date_id, open_rate, click_rate,
    count(*) OVER (PARTITION BY month_start_date_id) AS peers
FROM campaign_delivery_rates WHERE open_rate IS NOT NULL AND click_rate IS NOT NULL
