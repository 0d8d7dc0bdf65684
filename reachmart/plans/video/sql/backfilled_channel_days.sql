-- The channel fact that a backfill stores, without the generated id.
SELECT d.* REPLACE (NULL::BIGINT AS channel_videos_published)
FROM videos_published_daily d JOIN month_windows USING (channel_id)
WHERE strptime(date_id::VARCHAR, '%Y%m%d') BETWEEN window_start AND window_end
