SELECT *, row_number() OVER (ORDER BY user_id, page_offset, slot) AS campaign_id
FROM campaign_entries
WHERE entry.status = 'sent' AND send_time >= TIMESTAMPTZ '2025-01-01 00:00:00Z'
