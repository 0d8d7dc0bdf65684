-- The segmented videos without their segment.
SELECT video_id, channel_id, sum(views)::BIGINT AS views, duration_seconds
FROM video_daily_per_video JOIN video_dim USING (video_id, channel_id)
WHERE duration_seconds IS NOT NULL GROUP BY ALL HAVING sum(views) > 0
