SELECT channel_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC NULLS LAST, video_id))::INT AS place,
    video_id, published_at, title, view_count, like_count, comment_count
FROM public_snapshot
QUALIFY place <= 5
