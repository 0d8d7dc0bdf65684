WITH pulls AS (
    SELECT video_id, pulled_at, channel_id, view_count, like_count FROM video_documents
    QUALIFY row_number() OVER (PARTITION BY video_id, pulled_at ORDER BY response_id DESC, slot DESC) = 1
)
SELECT *, lag(pulled_at) OVER history AS previous_pulled_at,
    view_count - lag(view_count) OVER history AS views_gained,
    like_count - lag(like_count) OVER history AS likes_gained,
    views_gained / ((epoch_us(pulled_at) - epoch_us(previous_pulled_at)) / 86400e6) AS views_per_day
FROM pulls
WINDOW history AS (PARTITION BY video_id ORDER BY pulled_at)
