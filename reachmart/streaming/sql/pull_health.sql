SELECT timezone('UTC', date_trunc('hour', timezone('UTC', pulled_at))) AS hour_start, family, count(*) AS responses,
    count(*) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status = 400) AS unsupported,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IN (500, 502, 503, 504)) AS server_errors,
    responses - succeeded - unsupported - rate_limited - server_errors AS other_failures,
    coalesce(sum(len(body.rows)) FILTER (http_status = 200), 0)::BIGINT AS matrix_rows
FROM (SELECT DISTINCT ON (response_id) * FROM report_pages)
GROUP BY 1, 2
