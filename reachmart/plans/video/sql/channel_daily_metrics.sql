SELECT channel_id, date, coalesce(trunc(views), 0)::BIGINT AS channel_views,
    try_cast(round_even(coalesce(estimated_minutes_watched, 0) / 60 * 100, 0) / 100 AS DECIMAL(12, 2))
        AS channel_watch_time_hours,
    coalesce(trunc(subscribers_gained), 0)::BIGINT AS channel_subscribers_gained,
    coalesce(trunc(subscribers_lost), 0)::BIGINT AS channel_subscribers_lost,
    channel_subscribers_gained - channel_subscribers_lost AS channel_subscribers_net_change
FROM report_rows
WHERE mode = 'channel'
