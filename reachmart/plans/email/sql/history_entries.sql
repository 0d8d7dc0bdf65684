WITH histories AS (
    SELECT g.*, audience_id
    FROM mail_growth_responses g JOIN audience_dim a ON a.user_id = g.user_id AND mailchimp_list_id = list_id
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY audience_id ORDER BY pulled_at DESC, response_id DESC) = 1
)
SELECT user_id, audience_id, response_id, slot, entry,
    CASE WHEN regexp_full_match(entry.month, '\d{4}-\d\d') AND entry.month >= '0001'
        THEN try_cast(entry.month || '-01' AS DATE) END AS month_start_date
FROM (SELECT *, unnest(body.history) AS entry, generate_subscripts(body.history, 1) AS slot FROM histories)
