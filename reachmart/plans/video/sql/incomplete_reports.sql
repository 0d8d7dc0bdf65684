WITH landed AS (
    SELECT request_id, page_no, coalesce(body.nextPageToken, '') = '' AS is_last FROM report_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY pulled_at DESC, response_id DESC) = 1
), unbroken AS (
    SELECT * FROM landed WHERE page_no >= 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY page_no) - 1 = page_no
)
SELECT request_id, channel_id, family,
    (SELECT count(*)::INT FROM unbroken u WHERE u.request_id = p.request_id) AS first_missing_page,
    (SELECT count(*) FROM landed l WHERE l.request_id = p.request_id) AS pages_landed,
    http_status AS last_status, http_status = 400 AS unsupported
FROM report_pages p
WHERE request_id NOT IN (SELECT request_id FROM unbroken WHERE is_last)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pulled_at DESC, response_id DESC) = 1
