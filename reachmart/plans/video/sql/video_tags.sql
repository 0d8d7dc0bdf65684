SELECT DISTINCT video_id, channel_id, lower(trim(piece, ' ')) AS tag
FROM (SELECT *, unnest(string_split(tags, ',')) AS piece FROM video_dim)
WHERE tag <> ''
