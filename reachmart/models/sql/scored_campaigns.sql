-- The scored campaigns without their prediction.
SELECT campaign_id, user_id, open_rate::DOUBLE AS actual_open_rate,
    avg(open_rate) FILTER (send_time < '2025-03-15 00:00:00Z') OVER () AS baseline_open_rate
FROM campaign_delivery_rates JOIN campaign_dim USING (campaign_id, user_id)
WHERE open_rate BETWEEN 0 AND 1
QUALIFY send_time >= '2025-03-15 00:00:00Z'
