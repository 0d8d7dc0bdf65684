WITH checks(table_name, column_name, rule, rows_checked, violations) AS (
    SELECT 'channel_dim', 'channel_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(channel_id) OVER (PARTITION BY channel_id) AS copies FROM channel_dim)
    UNION ALL SELECT 'video_dim', 'video_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(video_id) OVER (PARTITION BY video_id) AS copies FROM video_dim)
    UNION ALL SELECT 'audience_dim', 'mailchimp_list_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(mailchimp_list_id) OVER (PARTITION BY mailchimp_list_id) AS copies FROM audience_dim)
    UNION ALL SELECT 'campaign_dim', 'mailchimp_campaign_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(mailchimp_campaign_id) OVER (PARTITION BY mailchimp_campaign_id) AS copies FROM campaign_dim)
    UNION ALL SELECT 'video_dim', 'channel_id', 'not_null', count(*), count(*) - count(channel_id)
    FROM video_dim
    UNION ALL SELECT 'campaign_monthly', 'audience_id', 'not_null', count(*), count(*) - count(audience_id)
    FROM campaign_monthly
    UNION ALL SELECT 'channel_dim', 'channel_name', 'length', count(*), count(*) FILTER (length(channel_name) > 255)
    FROM channel_dim
    UNION ALL SELECT 'channel_dim', 'country', 'length', count(*), count(*) FILTER (length(country) > 2)
    FROM channel_dim
    UNION ALL SELECT 'channel_dim', 'custom_url', 'length', count(*), count(*) FILTER (length(custom_url) > 100)
    FROM channel_dim
    UNION ALL SELECT 'channel_dim', 'banner_url', 'length', count(*), count(*) FILTER (length(banner_url) > 500)
    FROM channel_dim
    UNION ALL SELECT 'video_dim', 'language', 'length', count(*), count(*) FILTER (length(language) > 10)
    FROM video_dim
    UNION ALL SELECT 'video_dim', 'privacy_status', 'length', count(*), count(*) FILTER (length(privacy_status) > 20)
    FROM video_dim
    UNION ALL SELECT 'video_dim', 'thumbnail_url', 'length', count(*), count(*) FILTER (length(thumbnail_url) > 500)
    FROM video_dim
    UNION ALL SELECT 'audience_dim', 'audience_name', 'length', count(*), count(*) FILTER (length(audience_name) > 255)
    FROM audience_dim
    UNION ALL SELECT 'campaign_dim', 'campaign_name', 'length', count(*), count(*) FILTER (length(campaign_name) > 255)
    FROM campaign_dim
    UNION ALL SELECT 'campaign_dim', 'campaign_type', 'length', count(*), count(*) FILTER (length(campaign_type) > 50)
    FROM campaign_dim
    UNION ALL SELECT 'campaign_dim', 'subject_line', 'length', count(*), count(*) FILTER (length(subject_line) > 255)
    FROM campaign_dim
    UNION ALL SELECT 'campaign_dim', 'from_name', 'length', count(*), count(*) FILTER (length(from_name) > 255)
    FROM campaign_dim
    UNION ALL SELECT 'campaign_dim', 'reply_to', 'length', count(*), count(*) FILTER (length(reply_to) > 255)
    FROM campaign_dim
    UNION ALL SELECT 'campaign_dim', 'archive_url', 'length', count(*), count(*) FILTER (length(archive_url) > 500)
    FROM campaign_dim
    UNION ALL SELECT 'video_daily_per_video', 'watch_time_hours', 'precision', count(*),
        count(*) FILTER (abs(watch_time_hours) >= 1e10)
    FROM video_daily_per_video
    UNION ALL SELECT 'video_daily_per_video', 'avg_view_duration', 'precision', count(*),
        count(*) FILTER (abs(avg_view_duration) >= 1e6)
    FROM video_daily_per_video
    UNION ALL SELECT 'video_daily_per_video', 'retention_rate', 'precision', count(*),
        count(*) FILTER (abs(retention_rate) >= 10)
    FROM video_daily_per_video
)
SELECT * FROM checks
