WITH in_range AS (
    SELECT d.*, window_end, count(*) OVER (PARTITION BY mode, video_id, date) AS claims
    FROM stitched_video_days d
    JOIN month_windows w ON w.channel_id = d.channel_id AND date BETWEEN window_start AND window_end
)
SELECT mode, video_id, d.channel_id, strftime(date, '%Y%m%d')::INT AS date_id,
    CASE WHEN duration_seconds > 600 THEN 'long' WHEN duration_seconds > 59 THEN 'medium'
        WHEN duration_seconds >= 0 THEN 'short' END AS content_length_category,
    views, NULL::BIGINT AS unique_views, try_cast(watch_time_hours AS DECIMAL(12, 2)) AS watch_time_hours,
    try_cast(avg_view_duration AS DECIMAL(8, 2)) AS avg_view_duration, impressions, impression_ctr, likes, comments,
    shares, engagements_total, try_cast(retention_rate AS DECIMAL(5, 4)) AS retention_rate, subscribers_gained, is_live
FROM in_range d LEFT JOIN video_dim v USING (video_id)
WHERE if(mode = 'bulk', claims = 1, v.channel_id = d.channel_id AND publish_date <= window_end)
    AND abs(d.watch_time_hours) < 1e10 AND abs(d.avg_view_duration) < 1e6 AND coalesce(abs(d.retention_rate), 0) < 10
