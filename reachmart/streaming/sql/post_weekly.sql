WITH days(platform, profile_id, post_id, date_id, shown, clicked, engaged) AS (
    SELECT 'linkedin', external_account_id, external_content_id, date_id, impressions, clicks, engagements_total
    FROM linkedin_post_daily
    UNION ALL
    SELECT 'facebook', page_id, post_id, date_id, post_impressions, post_clicks, post_engagements_total
    FROM facebook_post_daily
)
SELECT platform, profile_id, date_trunc('week', strptime(date_id::VARCHAR, '%Y%m%d')::DATE)::DATE AS week_start_date,
    count(DISTINCT post_id) AS posts, coalesce(sum(shown), 0)::BIGINT AS impressions,
    coalesce(sum(clicked), 0)::BIGINT AS clicks, sum(engaged)::BIGINT AS engagements_total
FROM days GROUP BY ALL
