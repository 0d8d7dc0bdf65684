WITH current_pages AS (
    SELECT * FROM mail_campaign_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY user_id, page_offset ORDER BY pulled_at DESC, response_id DESC) = 1
)
SELECT user_id, page_offset, response_id, slot, entry, entry.send_time AS text,
    CASE WHEN regexp_full_match(text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            AND text >= '0001'
        THEN try_cast(text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ) END
        AS send_time
FROM (SELECT *, unnest(body.campaigns) AS entry, generate_subscripts(body.campaigns, 1) AS slot FROM current_pages)
