WITH orphans(child, column_name, missing_value) AS (
    SELECT 'video_daily_bulk', 'video_id', video_id::VARCHAR FROM video_daily_bulk
    WHERE video_id NOT IN (SELECT video_id FROM video_dim)
    UNION ALL SELECT 'video_daily_bulk', 'channel_id', channel_id::VARCHAR FROM video_daily_bulk
    WHERE channel_id NOT IN (SELECT channel_id FROM channel_dim)
    UNION ALL SELECT 'video_daily_bulk', 'date', date::VARCHAR FROM video_daily_bulk
    WHERE date NOT IN (SELECT date FROM calendar_dim)
    UNION ALL SELECT 'channel_daily_metrics', 'channel_id', channel_id::VARCHAR FROM channel_daily_metrics
    WHERE channel_id NOT IN (SELECT channel_id FROM channel_dim)
    UNION ALL SELECT 'channel_daily_metrics', 'date', date::VARCHAR FROM channel_daily_metrics
    WHERE date NOT IN (SELECT date FROM calendar_dim)
    UNION ALL SELECT 'audience_monthly', 'user_id', user_id::VARCHAR FROM audience_monthly
    WHERE user_id NOT IN (SELECT user_id FROM user_dim)
    UNION ALL SELECT 'campaign_monthly', 'user_id', user_id::VARCHAR FROM campaign_monthly
    WHERE user_id NOT IN (SELECT user_id FROM user_dim)
    UNION ALL SELECT 'linkedin_post_daily', 'external_account_id', external_account_id::VARCHAR FROM linkedin_post_daily
    WHERE external_account_id NOT IN (SELECT external_id FROM linkedin_dims WHERE dimension = 'account')
    UNION ALL SELECT 'facebook_page_daily', 'user_id', user_id::VARCHAR FROM facebook_page_daily
    WHERE user_id NOT IN (SELECT user_id FROM user_dim)
    UNION ALL SELECT 'facebook_post_daily', 'user_id', user_id::VARCHAR FROM facebook_post_daily
    WHERE user_id NOT IN (SELECT user_id FROM user_dim)
    UNION ALL SELECT 'facebook_post_daily', 'page_id', page_id::VARCHAR FROM facebook_post_daily
    WHERE page_id NOT IN (SELECT page_id FROM facebook_page_daily)
    UNION ALL SELECT 'audience_monthly', 'month_start_date', month_start_date::VARCHAR FROM audience_monthly
    WHERE month_start_date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-04-15'
    UNION ALL SELECT 'campaign_monthly', 'month_start_date', month_start_date::VARCHAR FROM campaign_monthly
    WHERE month_start_date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-04-15'
)
SELECT *, count(*) AS child_rows FROM orphans GROUP BY ALL
