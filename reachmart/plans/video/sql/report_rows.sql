SELECT * EXCLUDE (pulled_at, response_id, row_no)
FROM report_pulls
QUALIFY row_number() OVER (
    PARTITION BY mode, channel_id, video_id, family, date ORDER BY pulled_at DESC, response_id DESC, row_no DESC
) = 1
