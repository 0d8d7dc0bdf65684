WITH aged AS (
    SELECT video_id, channel_id, publish_date, views, (date - publish_date)::INT AS age,
        sum(views) OVER (PARTITION BY video_id ORDER BY date) AS so_far,
        sum(views) OVER (PARTITION BY video_id) AS total
    FROM video_daily_per_video JOIN video_dim USING (video_id, channel_id)
    WHERE views > 0 AND date >= publish_date
)
SELECT video_id, channel_id, publish_date, sum(if(age < 1, views, 0))::BIGINT AS views_1d,
    sum(if(age < 7, views, 0))::BIGINT AS views_7d, sum(if(age < 28, views, 0))::BIGINT AS views_28d,
    sum(views)::BIGINT AS total_views, first(age ORDER BY views DESC, age) AS peak_age,
    min(age) FILTER (2 * so_far >= total) AS half_age
FROM aged GROUP BY ALL
