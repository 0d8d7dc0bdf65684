-- Without the generated ids.
SELECT external_account_id, external_campaign_id,
    first_value(account_name) OVER (PARTITION BY external_account_id ORDER BY pulled_at DESC, record_id DESC)
        AS account_name,
    campaign_name, status, strftime(start_date, '%Y%m%d')::INT AS start_date_id,
    strftime(end_date, '%Y%m%d')::INT AS end_date_id,
    if(min(pulled_at) OVER campaign < TIMESTAMPTZ '2025-03-01 00:00:00Z', 1, 2) AS first_load
FROM outreach_days
WHERE external_account_id <> '' AND external_campaign_id <> ''
WINDOW campaign AS (PARTITION BY external_account_id, external_campaign_id)
QUALIFY row_number() OVER (campaign ORDER BY pulled_at DESC, record_id DESC) = 1
