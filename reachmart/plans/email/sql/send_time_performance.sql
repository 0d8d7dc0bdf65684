WITH slots AS (
    SELECT user_id, isodow(timezone('UTC', send_time))::INT AS day_of_week,
        hour(timezone('UTC', send_time))::INT AS send_hour, count(*) AS campaigns,
        sum(emails_delivered)::BIGINT AS emails_delivered, sum(unique_opens) AS opens, sum(unique_clicks) AS clicks
    FROM campaign_delivery_rates JOIN campaign_dim USING (campaign_id, user_id)
    WHERE emails_delivered > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (opens, clicks), opens / emails_delivered AS open_rate, clicks / emails_delivered AS click_rate,
    open_rate / nullif(sum(opens) OVER account / sum(emails_delivered) OVER account, 0) AS open_lift
FROM slots
WINDOW account AS (PARTITION BY user_id)
