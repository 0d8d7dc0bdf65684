SELECT w.channel_id, v.video_id, window_start, window_end, count(DISTINCT p.response_id) AS failed_tries
FROM month_windows w
JOIN video_dim v ON v.channel_id = w.channel_id AND publish_date <= window_end
LEFT JOIN report_pages p ON p.channel_id = w.channel_id AND p.video_id = v.video_id AND family = 'core'
    AND start_date <= window_start AND end_date >= window_end
GROUP BY ALL
HAVING count(*) FILTER (http_status = 200) = 0
