WITH verdicts(source, response_id, slot, user_id, reason) AS (
    SELECT 'lists', response_id, slot, user_id,
        CASE WHEN coalesce(entry.id, '') = '' THEN 'missing_id'
            WHEN row_number() OVER (PARTITION BY user_id, entry.id ORDER BY page_offset DESC, slot DESC) > 1
            THEN 'repeated_id' END
    FROM list_entries
    UNION ALL
    SELECT 'campaigns', response_id, slot, user_id, 'bad_send_time' FROM campaign_entries
    WHERE entry.status = 'sent' AND send_time IS NULL
    UNION ALL
    SELECT 'campaigns', response_id, slot, user_id,
        CASE WHEN coalesce(entry.id, '') = '' THEN 'missing_id'
            WHEN campaign_id NOT IN (SELECT campaign_id FROM campaign_dim) THEN 'repeated_id'
            WHEN campaign_id NOT IN (SELECT campaign_id FROM campaign_metrics) THEN 'no_report' END
    FROM sent_entries
    UNION ALL
    SELECT 'history', response_id, slot, user_id, 'bad_month' FROM history_entries WHERE month_start_date IS NULL
)
SELECT source, response_id, slot::INT AS position, user_id, reason FROM verdicts WHERE reason IS NOT NULL
