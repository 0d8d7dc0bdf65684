SELECT channel_id, pulled_at_utc, nullif(channel_title, '') AS channel_title, subscriber_count, video_id,
    nullif(title, '') AS title, nullif(v.published_at, '') AS published_at, v.view_count, like_count, comment_count,
    nullif(duration, '') AS duration
FROM channel_snapshot LEFT JOIN public_snapshot v USING (channel_id)
