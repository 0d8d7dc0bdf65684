SELECT channel_id, coalesce(min(publish_date), DATE '2025-04-15' - 365) AS window_start,
    DATE '2025-04-15' AS window_end, window_start || '_to_' || window_end AS window_key,
    count(*) FILTER (publish_date <= DATE '2025-04-15') AS eligible_videos
FROM channel_dim LEFT JOIN video_dim USING (channel_id)
GROUP BY channel_id
HAVING window_start <= window_end
