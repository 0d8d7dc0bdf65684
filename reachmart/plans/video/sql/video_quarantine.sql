SELECT video_id, d.channel_id, strftime(date, '%Y%m%d')::INT AS date_id, 'overflow' AS reason, views, watch_time_hours,
    avg_view_duration, impressions, impression_ctr, retention_rate, likes, comments, shares, subscribers_gained
FROM video_daily_per_video d
JOIN video_dim USING (video_id)
JOIN month_windows w ON w.channel_id = d.channel_id AND date BETWEEN window_start AND window_end
WHERE publish_date <= window_end
    AND (abs(watch_time_hours) >= 1e10 OR abs(avg_view_duration) >= 1e6 OR abs(retention_rate) >= 10)
