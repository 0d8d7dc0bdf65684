WITH activity(user_id, platform, date_id, measures) AS (
    SELECT user_id, 'video', date_id, MAP {
        'views': views, 'impressions': impressions, 'engagements': engagements_total,
        'watch_time_hours': watch_time_hours::DOUBLE
    } FROM video_backfill JOIN channel_dim USING (channel_id)
    UNION ALL SELECT user_id, 'video', date_id, MAP {'subscribers_net_change': channel_subscribers_net_change}
    FROM videos_published_daily JOIN channel_dim USING (channel_id)
    UNION ALL SELECT user_id, 'email', month_start_date_id, MAP {
        'campaigns': 1, 'emails_sent': emails_sent, 'emails_delivered': emails_delivered, 'unique_opens': unique_opens,
        'unique_clicks': unique_clicks, 'unsubscribes': unsubscribes
    } FROM campaign_delivery_rates
    UNION ALL SELECT user_id, 'email', strftime(month_start_date, '%Y%m%d')::INT,
        MAP {'subscribers_net_change': subscribers_netchange} FROM audience_monthly
    UNION ALL SELECT user_id, 'linkedin', date_id, MAP {
        'impressions': impressions, 'reach': reach, 'clicks': clicks, 'engagements': engagements_total
    } FROM linkedin_post_daily
    UNION ALL SELECT user_id, 'linkedin', date_id, MAP {
        'profile_views': profile_views, 'followers_net_change': followers_net_change
    } FROM linkedin_account_daily
    UNION ALL SELECT user_id, 'facebook', date_id, MAP {
        'impressions': post_impressions, 'reach': post_reach, 'clicks': post_clicks,
        'engagements': post_engagements_total
    } FROM facebook_post_daily
    UNION ALL SELECT user_id, 'facebook', date_id, MAP {
        'profile_views': profile_views, 'followers_net_change': page_followers_netchange
    } FROM facebook_page_daily
    UNION ALL SELECT user_id, 'outreach', date_id, MAP {
        'invites_sent': invites_sent, 'invites_accepted': invites_accepted, 'messages_sent': messages_sent,
        'messages_responded': messages_responded, 'profiles_viewed': profiles_viewed,
        'positive_replies': positive_replies, 'negative_replies': negative_replies
    } FROM outreach_campaign_daily
), totals AS (
    SELECT user_id, platform, make_date(date_id // 10000, date_id // 100 % 100, 1) AS month_start_date,
        measure.key AS kpi, sum(measure.value) AS value
    FROM (SELECT *, unnest(map_entries(measures)) AS measure FROM activity) GROUP BY ALL
), cards AS (
    SELECT * FROM totals
    UNION ALL
    SELECT user_id, platform, month_start_date, rate, a.value / nullif(b.value, 0)
    FROM totals a JOIN totals b USING (user_id, platform, month_start_date) JOIN (
        VALUES ('video', 'engagement_rate', 'engagements', 'views'),
            ('video', 'hours_per_view', 'watch_time_hours', 'views'),
            ('email', 'delivery_rate', 'emails_delivered', 'emails_sent'),
            ('email', 'open_rate', 'unique_opens', 'emails_delivered'),
            ('email', 'click_rate', 'unique_clicks', 'emails_delivered'),
            ('email', 'click_to_open_rate', 'unique_clicks', 'unique_opens'),
            ('email', 'unsubscribe_rate', 'unsubscribes', 'emails_delivered'),
            ('linkedin', 'engagement_rate', 'engagements', 'impressions'),
            ('linkedin', 'click_rate', 'clicks', 'impressions'),
            ('facebook', 'engagement_rate', 'engagements', 'impressions'),
            ('facebook', 'click_rate', 'clicks', 'impressions'),
            ('outreach', 'acceptance_rate', 'invites_accepted', 'invites_sent'),
            ('outreach', 'response_rate', 'messages_responded', 'messages_sent')
    ) rates(platform, rate, part, whole) USING (platform)
    WHERE a.kpi = part AND b.kpi = whole
)
SELECT c.*, earlier.value AS previous_value, (c.value - earlier.value) / nullif(abs(earlier.value), 0) AS change
FROM cards c
LEFT JOIN cards earlier ON earlier.user_id = c.user_id AND earlier.platform = c.platform AND earlier.kpi = c.kpi
    AND earlier.month_start_date = c.month_start_date - INTERVAL 1 MONTH
WHERE c.value IS NOT NULL
