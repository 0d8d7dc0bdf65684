SELECT channel_id, month_start_date, coalesce(content_length_category, 'unknown') AS content_length_category, is_live,
    count(DISTINCT video_id) AS videos, sum(views)::BIGINT AS views,
    sum(engagements_total)::BIGINT AS engagements_total,
    sum(watch_time_hours)::DECIMAL(22, 2) AS watch_time_hours,
    sum(views) / nullif(sum(sum(views)) OVER (PARTITION BY channel_id, month_start_date), 0) AS view_share,
    sum(retention_rate::DOUBLE * views) FILTER (views > 0)
        / sum(views) FILTER (views > 0 AND retention_rate IS NOT NULL) AS retention_rate
FROM (SELECT *, make_date(date_id // 10000, date_id // 100 % 100, 1) AS month_start_date FROM video_backfill)
GROUP BY 1, 2, 3, 4
