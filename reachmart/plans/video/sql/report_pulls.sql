WITH landed AS (
    SELECT DISTINCT ON (response_id) * FROM report_pages WHERE http_status = 200
), first_pages AS (
    SELECT request_id, body.columnHeaders AS headers FROM landed WHERE page_no = 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pulled_at DESC, response_id DESC) = 1
), places AS (
    SELECT request_id, header.name AS name, place
    FROM (SELECT request_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS place FROM first_pages)
), matrix_rows AS (
    SELECT * EXCLUDE (body), unnest(body.rows) AS cells, generate_subscripts(body.rows, 1) AS row_no FROM landed
), named_cells AS (
    SELECT *, cells[place] AS cell,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND abs(try_cast(cell AS DOUBLE)) < 1e12 THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' THEN try_cast(cell AS DATE) END AS day
    FROM matrix_rows JOIN places USING (request_id)
    WHERE place <= len(cells)
    QUALIFY place = max(place) OVER (PARTITION BY response_id, row_no, name)
), decoded AS (
    SELECT CASE WHEN family = 'channel' THEN 'channel' WHEN video_id IS NULL THEN 'bulk' ELSE 'per_video' END AS mode,
        channel_id,
        CASE WHEN family <> 'channel' THEN coalesce(video_id, max(cell) FILTER (name = 'video')) END AS video_id,
        family, max(day) FILTER (name = 'day') AS date,
        max(number) FILTER (name = 'views') AS views,
        max(number) FILTER (name = 'estimatedMinutesWatched') AS estimated_minutes_watched,
        max(number) FILTER (name = 'averageViewDuration') AS average_view_duration,
        max(number) FILTER (name = 'averageViewPercentage') AS average_view_percentage,
        max(number) FILTER (name = 'videoThumbnailImpressions') AS video_thumbnail_impressions,
        max(number) FILTER (name = 'videoThumbnailImpressionsClickRate') AS video_thumbnail_impressions_click_rate,
        max(number) FILTER (name = 'likes') AS likes,
        max(number) FILTER (name = 'comments') AS comments,
        max(number) FILTER (name = 'shares') AS shares,
        max(number) FILTER (name = 'subscribersGained') AS subscribers_gained,
        max(number) FILTER (name = 'subscribersLost') AS subscribers_lost,
        pulled_at, response_id, row_no
    FROM named_cells
    GROUP BY response_id, row_no, pulled_at, channel_id, named_cells.video_id, family
)
SELECT * FROM decoded WHERE date IS NOT NULL AND (mode = 'channel' OR video_id <> '')
