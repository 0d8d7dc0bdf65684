SELECT CASE grouping(channel_id, year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'channel' ELSE 'total' END AS level,
    channel_id, year, quarter, month, count(DISTINCT video_id) FILTER (views > 0) AS active_videos,
    sum(views)::BIGINT AS views, sum(impressions)::BIGINT AS impressions,
    sum(engagements_total)::BIGINT AS engagements_total, sum(subscribers_gained)::BIGINT AS subscribers_gained,
    sum(watch_time_hours::DECIMAL(18, 2))::DECIMAL(22, 2) AS watch_time_hours,
    sum(engagements_total) / nullif(sum(views), 0) AS engagement_rate,
    sum(retention_rate::DOUBLE * views) FILTER (views > 0)
        / sum(views) FILTER (views > 0 AND retention_rate IS NOT NULL) AS retention_rate
FROM (
    SELECT *, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month
    FROM video_daily_per_video
)
GROUP BY ROLLUP (channel_id, year, quarter, month)
HAVING count(*) > 0
