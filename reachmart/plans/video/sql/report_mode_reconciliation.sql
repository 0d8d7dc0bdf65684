SELECT channel_id, video_id, date,
    CASE WHEN b.views IS NULL THEN 'only_per_video' WHEN p.views IS NULL THEN 'only_bulk' ELSE 'differs' END AS finding,
    p.views AS per_video_views, b.views AS bulk_views,
    p.impressions AS per_video_impressions, b.impressions AS bulk_impressions,
    p.engagements_total AS per_video_engagements, b.engagements_total AS bulk_engagements
FROM video_daily_per_video p FULL JOIN video_daily_bulk b USING (channel_id, video_id, date)
WHERE channel_id IN (SELECT channel_id FROM video_daily_per_video INTERSECT SELECT channel_id FROM video_daily_bulk)
    AND (p.views IS DISTINCT FROM b.views OR p.impressions <> b.impressions
        OR p.engagements_total <> b.engagements_total)
