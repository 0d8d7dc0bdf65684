-- The channel forecast without its prediction.
SELECT channel_id, day::DATE AS date,
    coalesce(sum(greatest(channel_views, 0)) FILTER (date = day), 0)::BIGINT AS actual_views,
    coalesce(sum(greatest(channel_views, 0)) FILTER (date BETWEEN '2025-03-04' AND '2025-03-31'), 0) / 28
        AS baseline_views
FROM channel_daily_metrics, generate_series(DATE '2025-04-01', DATE '2025-04-14', INTERVAL 1 DAY) ahead(day)
GROUP BY channel_id, day HAVING min(channel_daily_metrics.date) < '2025-04-01'
