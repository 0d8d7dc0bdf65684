SELECT d.video_id, d.channel_id, d.date, d.views,
    coalesce(sum(earlier.views) FILTER (earlier.date >= d.date - 28), 0)::BIGINT AS previous_views,
    CASE WHEN previous_views > 0 THEN d.views / (previous_views / 28) END AS ratio
FROM video_daily_per_video d
JOIN video_daily_per_video earlier ON earlier.video_id = d.video_id AND earlier.date < d.date
WHERE d.views >= 20
GROUP BY 1, 2, 3, 4
HAVING min(earlier.date) <= d.date - 28 AND 28 * d.views >= 5 * previous_views
