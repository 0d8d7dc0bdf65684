WITH items AS (
    SELECT channel_id, pulled_at, response_id, unnest(body.items) AS item, generate_subscripts(body.items, 1) AS slot
    FROM video_responses
    WHERE http_status = 200
)
SELECT channel_id, pulled_at, response_id, slot, item, item.id AS video_id,
    CASE WHEN regexp_full_match(viewCount, '[0-9]{1,18}') THEN viewCount::BIGINT END AS view_count,
    CASE WHEN regexp_full_match(likeCount, '[0-9]{1,18}') THEN likeCount::BIGINT END AS like_count,
    CASE WHEN regexp_full_match(commentCount, '[0-9]{1,18}') THEN commentCount::BIGINT END AS comment_count
FROM (SELECT *, unnest(item.statistics) FROM items)
WHERE item.id <> ''
