SELECT ['channel_month', 'channel', 'month', 'total'][grouping(channel_id, month_start_date) + 1] AS level,
    channel_id, month_start_date, count(*) AS video_days, count(DISTINCT video_id) AS active_videos
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start_date FROM video_daily_per_video WHERE views > 0)
GROUP BY CUBE (channel_id, month_start_date)
HAVING count(*) > 0
