-- The values that the approximate percentiles are taken from.
SELECT make_date(date_id // 10000, date_id // 100 % 100, 1) AS month_start_date,
    coalesce(content_length_category, 'unknown') AS content_length_category, list(views ORDER BY views) AS views
FROM video_backfill GROUP BY ALL
