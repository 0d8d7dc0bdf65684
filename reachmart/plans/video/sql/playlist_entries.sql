WITH current_pages AS (
    SELECT * FROM playlist_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page_no ORDER BY pulled_at DESC, response_id DESC) = 1
)
SELECT playlist_id, page_no, slot, item.contentDetails.videoId AS video_id
FROM (SELECT *, unnest(body.items) AS item, generate_subscripts(body.items, 1) AS slot FROM current_pages)
WHERE item.contentDetails.videoId <> ''
