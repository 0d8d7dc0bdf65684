WITH top_weeks AS (
    SELECT *, strptime(week_start_date_id::VARCHAR, '%Y%m%d')::DATE AS week FROM video_rank_weekly WHERE rank_desc <= 10
), marked AS (
    SELECT *, lag(week) OVER (PARTITION BY video_id, metric_name ORDER BY week) IS DISTINCT FROM week - 7 AS begins
    FROM top_weeks
), streaks AS (
    SELECT *, max(week) FILTER (begins) OVER (PARTITION BY video_id, metric_name ORDER BY week) AS first_week
    FROM marked
)
SELECT channel_id, video_id, metric_name, first_week, max(week) AS last_week, count(*)::INT AS weeks,
    min(rank_desc) AS best_rank, (count(*) FILTER (rank_desc = 1))::INT AS weeks_at_top
FROM streaks GROUP BY ALL
