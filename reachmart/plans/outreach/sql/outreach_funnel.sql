WITH lives AS (
    SELECT external_account_id, external_campaign_id, status, count(*) AS days,
        coalesce(sum(COLUMNS('^(invites|messages)_')), 0)::BIGINT
    FROM outreach_campaign_daily JOIN outreach_dims USING (external_account_id, external_campaign_id)
    GROUP BY 1, 2, 3
)
SELECT *, invites_accepted / nullif(invites_sent, 0) AS acceptance_rate,
    messages_responded / nullif(messages_sent, 0) AS response_rate,
    sum(invites_accepted) OVER account / nullif(sum(invites_sent) OVER account, 0) AS account_acceptance_rate,
    sum(messages_responded) OVER account / nullif(sum(messages_sent) OVER account, 0) AS account_response_rate
FROM lives
WINDOW account AS (PARTITION BY external_account_id)
