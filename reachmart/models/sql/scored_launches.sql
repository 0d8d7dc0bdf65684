-- The launch forecast without its prediction.
SELECT video_id, publish_date, views_7d, views_28d - views_7d AS later_views FROM video_launch_curve
WHERE views_7d > 0 AND publish_date BETWEEN '2025-02-01' AND '2025-03-18'
