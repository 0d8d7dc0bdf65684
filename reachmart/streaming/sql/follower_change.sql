SELECT 'linkedin' AS platform, external_account_id AS profile_id, date_id, followers_total, followers_net_change
FROM linkedin_account_daily
UNION ALL
SELECT 'facebook', page_id, date_id, page_followers_total, page_followers_netchange FROM facebook_page_daily
