WITH first_places AS (
    SELECT channel_id, e.*
    FROM channel_dim JOIN playlist_entries e ON playlist_id = uploads_playlist_id
    QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY page_no, slot) = 1
)
SELECT channel_id, video_id, playlist_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY page_no, slot) AS position, page_no
FROM first_places
