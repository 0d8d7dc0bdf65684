WITH video_sums AS (
    SELECT channel_id, date, sum(views) AS views FROM video_daily_per_video GROUP BY ALL
), sides AS (
    SELECT channel_id, date, coalesce(channel_views, 0) AS own, coalesce(views, 0) AS summed
    FROM channel_daily_metrics FULL JOIN video_sums USING (channel_id, date)
)
SELECT channel_id, date_trunc('month', date)::DATE AS month_start_date, sum(own)::BIGINT AS channel_views,
    sum(summed)::BIGINT AS video_views, sum(own - summed)::BIGINT AS difference, count(*) AS days,
    count(*) FILTER (own <> summed) AS days_differing,
    first(date ORDER BY abs(own - summed) DESC, date) FILTER (own <> summed) AS worst_date
FROM sides GROUP BY 1, 2
