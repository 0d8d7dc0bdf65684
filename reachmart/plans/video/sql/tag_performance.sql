WITH totals AS (
    SELECT tag, video_id, channel_id, coalesce(sum(views), 0) AS viewed, coalesce(sum(engagements_total), 0) AS engaged
    FROM video_tags LEFT JOIN video_daily_per_video USING (video_id, channel_id)
    GROUP BY ALL
)
SELECT tag, count(*) AS videos, count(DISTINCT channel_id) AS channels, sum(viewed)::BIGINT AS views,
    sum(engaged)::BIGINT AS engagements_total, engagements_total / nullif(views, 0) AS engagement_rate,
    first(video_id ORDER BY viewed DESC, video_id) AS top_video_id
FROM totals GROUP BY tag
