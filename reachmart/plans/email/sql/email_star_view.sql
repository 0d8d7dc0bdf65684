WITH growth AS (
    SELECT * FROM audience_monthly
    QUALIFY audience_monthly_id = max(audience_monthly_id) OVER (PARTITION BY month_start_date, audience_id)
), months AS (
    SELECT month_start_date, user_id, audience_id, subscribers_total, subscribers_netchange, emails_sent, unique_opens,
        unique_clicks, c.unsubscribes AS campaign_unsubscribes, open_rate, click_rate
    FROM growth FULL JOIN campaign_monthly c USING (month_start_date, user_id, audience_id)
)
SELECT month_start_date, m.user_id, m.audience_id, user_name, mailchimp_list_id, audience_name,
    m.* EXCLUDE (month_start_date, user_id, audience_id)
FROM months m
LEFT JOIN user_dim u ON u.user_id = m.user_id
LEFT JOIN audience_dim a ON a.audience_id = m.audience_id
