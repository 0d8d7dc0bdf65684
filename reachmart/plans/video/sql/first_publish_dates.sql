-- One row per channel; null if it has no dated video.
SELECT min(publish_date) FROM channel_dim LEFT JOIN video_dim USING (channel_id) GROUP BY channel_id
