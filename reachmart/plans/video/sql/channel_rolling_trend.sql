WITH days AS (
    SELECT channel_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM channel_daily_metrics GROUP BY channel_id
), filled AS (
    SELECT channel_id, date, channel_views IS NOT NULL AS reported, coalesce(channel_views, 0) AS views,
        channel_subscribers_net_change AS net
    FROM days LEFT JOIN channel_daily_metrics USING (channel_id, date)
)
SELECT channel_id, date, reported, views,
    (sum(views) OVER (series ROWS 6 PRECEDING))::BIGINT AS views_7d,
    (sum(views) OVER (series ROWS 27 PRECEDING))::BIGINT AS views_28d,
    coalesce(sum(views) OVER (series ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING), 0)::BIGINT AS views_previous_28d,
    (views_28d - views_previous_28d) / nullif(views_previous_28d, 0) AS growth_28d,
    (sum(net) OVER series)::BIGINT AS subscribers_running
FROM filled
WINDOW series AS (PARTITION BY channel_id ORDER BY date)
