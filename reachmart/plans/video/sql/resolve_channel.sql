WITH answers AS (
    SELECT handle, lookup, body.items[1] AS item FROM channel_responses
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY handle, lookup ORDER BY pulled_at DESC, response_id DESC) = 1
)
SELECT asked.handle, coalesce(nullif(direct.item.id, ''), nullif(hit.item.snippet.channelId, '')) AS channel_id,
    CASE WHEN direct.item.id <> '' THEN 'handle' WHEN channel_id IS NOT NULL THEN 'search' ELSE 'unresolved' END
        AS resolved_by
FROM (SELECT DISTINCT handle FROM channel_responses WHERE lookup = 'handle' AND handle <> '') asked
LEFT JOIN answers direct ON direct.handle = asked.handle AND direct.lookup = 'handle'
LEFT JOIN answers hit ON hit.handle = asked.handle AND hit.lookup = 'search'
