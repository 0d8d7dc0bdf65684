SELECT video_id, date_id, date, year, quarter, month_name, iso_week, week_start_date, day_name, is_weekend,
    holiday_name, f.channel_id, channel_name, country, title, publish_date, language, content_length_category,
    CASE content_length_category WHEN 'short' THEN '<= 59 seconds' WHEN 'medium' THEN '60–600 seconds'
        WHEN 'long' THEN '> 600 seconds' END AS length_definition,
    f.is_live, views, watch_time_hours, impressions, engagements_total, retention_rate, subscribers_gained
FROM video_backfill f
LEFT JOIN calendar_dim USING (date_id)
LEFT JOIN channel_dim c ON c.channel_id = f.channel_id
LEFT JOIN video_dim USING (video_id)
