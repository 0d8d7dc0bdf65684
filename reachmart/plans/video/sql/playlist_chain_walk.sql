WITH RECURSIVE crawled AS (
    SELECT playlist_id, coalesce(page_token, '') AS token, nullif(body.nextPageToken, '') AS next_token,
        coalesce(len(body.items), 0) AS items
    FROM playlist_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY playlist_id, token ORDER BY pulled_at DESC, response_id DESC) = 1
), walk AS (
    SELECT * FROM crawled WHERE token = ''
    UNION
    SELECT c.* FROM walk w JOIN crawled c ON c.playlist_id = w.playlist_id AND c.token = w.next_token
), walks AS (
    SELECT w.playlist_id, count(*) AS reached, sum(w.items) AS items, bool_or(w.next_token IS NULL) AS ended,
        max(w.next_token) FILTER (c.token IS NULL) AS resume_token
    FROM walk w LEFT JOIN crawled c ON c.playlist_id = w.playlist_id AND c.token = w.next_token
    GROUP BY ALL
)
SELECT playlist_id,
    CASE WHEN ended THEN 'complete' WHEN reached IS NULL OR resume_token IS NOT NULL THEN 'broken' ELSE 'loop' END
        AS outcome,
    coalesce(reached, 0) AS pages_reached,
    (SELECT count(*) FROM crawled c WHERE c.playlist_id = p.playlist_id) - coalesce(reached, 0) AS pages_unreached,
    coalesce(items, 0)::BIGINT AS entries, resume_token
FROM (SELECT DISTINCT playlist_id FROM playlist_pages) p LEFT JOIN walks USING (playlist_id)
