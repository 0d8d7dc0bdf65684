UNPIVOT (
    SELECT mode, channel_id, video_id, family, date, views, likes, subscribers_gained FROM report_rows
    WHERE date BETWEEN DATE '2025-01-15' AND DATE '2025-02-14'
) ON views, likes, subscribers_gained INTO NAME metric_name VALUE metric_value
