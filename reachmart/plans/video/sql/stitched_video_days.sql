SELECT mode, video_id, channel_id, date, coalesce(trunc(c.views), 0)::BIGINT AS views,
    round_even(coalesce(c.estimated_minutes_watched, 0) / 60 * 100, 0) / 100 AS watch_time_hours,
    round_even(coalesce(c.average_view_duration, 0) * 100, 0) / 100 AS avg_view_duration,
    coalesce(trunc(i.video_thumbnail_impressions), 0)::BIGINT AS impressions,
    round_even(coalesce(i.video_thumbnail_impressions_click_rate, 0) * 10000, 0) / 10000 AS impression_ctr,
    round_even(c.average_view_percentage / if(c.average_view_percentage <= 1, 1, 100) * 10000, 0) / 10000
        AS retention_rate,
    coalesce(trunc(e.likes), 0)::BIGINT AS likes, coalesce(trunc(e.comments), 0)::BIGINT AS comments,
    coalesce(trunc(e.shares), 0)::BIGINT AS shares,
    (coalesce(trunc(e.likes), 0) + coalesce(trunc(e.comments), 0) + coalesce(trunc(e.shares), 0))::BIGINT
        AS engagements_total,
    coalesce(trunc(e.subscribers_gained), 0)::BIGINT AS subscribers_gained
FROM (SELECT * FROM report_rows WHERE family = 'core') c
LEFT JOIN (SELECT * FROM report_rows WHERE family = 'impressions') i USING (mode, channel_id, video_id, date)
LEFT JOIN (SELECT * FROM report_rows WHERE family = 'engagement') e USING (mode, channel_id, video_id, date)
