WITH observations AS (
    SELECT mode, channel_id, video_id, date, pulled_at, response_id, coalesce(trunc(views), 0)::BIGINT AS seen
    FROM report_pulls
    WHERE family IN ('core', 'channel')
    QUALIFY row_number() OVER (PARTITION BY response_id, video_id, date ORDER BY row_no DESC) = 1
)
SELECT mode, channel_id, video_id, date, count(*) AS pulls,
    first(seen ORDER BY pulled_at, response_id) AS first_views,
    last(seen ORDER BY pulled_at, response_id) AS last_views, max(pulled_at) AS last_pulled_at
FROM observations GROUP BY ALL
HAVING first_views <> last_views
