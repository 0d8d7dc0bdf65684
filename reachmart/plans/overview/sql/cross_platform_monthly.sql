WITH activity(user_id, platform, date_id, exposures, engagements, audience_change) AS (
    SELECT user_id, 'video', strftime(date, '%Y%m%d')::INT, views, engagements_total, 0
    FROM video_daily_per_video JOIN channel_dim USING (channel_id)
    UNION ALL SELECT user_id, 'video', strftime(date, '%Y%m%d')::INT, 0, 0, channel_subscribers_net_change
    FROM channel_daily_metrics JOIN channel_dim USING (channel_id)
    UNION ALL SELECT user_id, 'email', strftime(month_start_date, '%Y%m%d')::INT, emails_sent, unique_clicks, 0
    FROM campaign_monthly
    UNION ALL SELECT user_id, 'email', strftime(month_start_date, '%Y%m%d')::INT, 0, 0, subscribers_netchange
    FROM audience_monthly
    UNION ALL SELECT user_id, 'linkedin', date_id, impressions, engagements_total, 0 FROM linkedin_post_daily
    UNION ALL SELECT user_id, 'linkedin', date_id, 0, 0, followers_net_change FROM linkedin_account_daily
    UNION ALL SELECT user_id, 'facebook', date_id, post_impressions, post_engagements_total, 0 FROM facebook_post_daily
    UNION ALL SELECT user_id, 'facebook', date_id, 0, 0, page_followers_netchange FROM facebook_page_daily
    UNION ALL SELECT user_id, 'outreach', date_id, messages_sent, messages_responded, invites_accepted
    FROM outreach_campaign_daily
), months AS (
    SELECT user_id, platform, make_date(date_id // 10000, date_id // 100 % 100, 1) AS month_start_date,
        coalesce(sum(exposures), 0)::BIGINT AS exposures, coalesce(sum(engagements), 0)::BIGINT AS engagements,
        coalesce(sum(audience_change), 0)::BIGINT AS audience_change
    FROM activity GROUP BY ALL
)
SELECT m.*, m.engagements / nullif(m.exposures, 0) AS engagement_rate, earlier.exposures AS previous_exposures
FROM months m
LEFT JOIN months earlier ON earlier.user_id = m.user_id AND earlier.platform = m.platform
    AND earlier.month_start_date = m.month_start_date - INTERVAL 1 MONTH
