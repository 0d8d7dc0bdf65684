WITH documents_read AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS report FROM mail_reports WHERE http_status = 200
), first_reports AS (
    SELECT user_id, report ->> '$.id' AS mailchimp_campaign_id, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND abs(try_cast(text AS DOUBLE)) < 1e12 THEN try_cast(text AS DOUBLE) END
        FOR text IN json_extract_string(report, [
            '$.emails_sent', '$.opens.opens_total', '$.opens.unique_opens', '$.clicks.clicks_total',
            '$.clicks.unique_clicks', '$.bounces.hard_bounces', '$.bounces.soft_bounces', '$.unsubscribed',
            '$.abuse_reports', '$.opens.open_rate', '$.clicks.click_rate', '$.clicks.click_to_open_rate'
        ])
    ] AS numbers
    FROM documents_read
    QUALIFY row_number() OVER (PARTITION BY user_id, mailchimp_campaign_id ORDER BY pulled_at, response_id) = 1
)
SELECT c.campaign_id, c.user_id, c.mailchimp_campaign_id, (left(e.text, 7) || '-01')::DATE AS month_start_date,
    audience_id,
    coalesce(trunc(numbers[1]), 0)::BIGINT AS emails_sent,
    coalesce(trunc(numbers[2]), 0)::BIGINT AS opens_total,
    coalesce(trunc(numbers[3]), 0)::BIGINT AS unique_opens,
    coalesce(trunc(numbers[4]), 0)::BIGINT AS clicks_total,
    coalesce(trunc(numbers[5]), 0)::BIGINT AS unique_clicks,
    coalesce(trunc(numbers[6]), 0)::BIGINT AS bounces_hard,
    coalesce(trunc(numbers[7]), 0)::BIGINT AS bounces_soft,
    coalesce(trunc(numbers[8]), 0)::BIGINT AS unsubscribes,
    coalesce(trunc(numbers[9]), 0)::BIGINT AS abuse_reports,
    numbers[10] AS open_rate, numbers[11] AS click_rate, numbers[12] AS click_to_open_rate
FROM campaign_dim c
JOIN first_reports r ON r.user_id = c.user_id AND r.mailchimp_campaign_id = c.mailchimp_campaign_id
JOIN sent_entries e ON e.campaign_id = c.campaign_id
LEFT JOIN audience_dim a ON a.user_id = c.user_id AND mailchimp_list_id = e.entry.recipients.list_id
