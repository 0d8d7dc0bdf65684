SELECT d.* EXCLUDE (mode)
FROM stitched_video_days d JOIN video_dim v ON v.video_id = d.video_id AND v.channel_id = d.channel_id
WHERE mode = 'per_video' AND date_trunc('month', publish_date) <= date
