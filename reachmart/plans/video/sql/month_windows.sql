WITH days AS (
    SELECT channel_id, unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE AS day
    FROM backfill_range
), months AS (
    SELECT channel_id, min(day) AS window_start, max(day) AS window_end FROM days
    GROUP BY channel_id, date_trunc('month', day)
)
SELECT *, window_start || '_to_' || window_end AS window_key,
    (SELECT count(*) FROM video_dim v WHERE v.channel_id = m.channel_id AND publish_date <= window_end)
        AS eligible_videos
FROM months m
