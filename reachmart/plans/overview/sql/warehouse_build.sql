SELECT 'content_length_dim' AS table_name, 3::BIGINT AS row_count
UNION ALL SELECT 'user_dim', count(*) FROM user_dim
UNION ALL SELECT 'channel_dim', count(*) FROM channel_dim
UNION ALL SELECT 'video_dim', count(*) FROM video_dim
UNION ALL SELECT 'video_backfill', count(*) FROM video_backfill
UNION ALL SELECT 'videos_published_daily', count(*) FROM videos_published_daily
UNION ALL SELECT 'video_rank_weekly', count(*) FROM video_rank_weekly
UNION ALL SELECT 'audience_dim', count(*) FROM audience_dim
UNION ALL SELECT 'campaign_dim', count(*) FROM campaign_dim
UNION ALL SELECT 'audience_monthly', count(*) FROM audience_monthly
UNION ALL SELECT 'campaign_delivery_rates', count(*) FROM campaign_delivery_rates
UNION ALL SELECT 'campaign_rank_monthly', count(*) FROM campaign_rank_monthly
UNION ALL SELECT 'linkedin_account_daily', count(*) FROM linkedin_account_daily
UNION ALL SELECT 'linkedin_post_daily', count(*) FROM linkedin_post_daily
UNION ALL SELECT 'linkedin_post_rank_weekly', count(*) FROM linkedin_post_rank_weekly
UNION ALL SELECT 'facebook_page_daily', count(*) FROM facebook_page_daily
UNION ALL SELECT 'facebook_post_daily', count(*) FROM facebook_post_daily
UNION ALL SELECT 'facebook_post_rank_weekly', count(*) FROM facebook_post_rank_weekly
UNION ALL SELECT 'outreach_campaign_daily', count(*) FROM outreach_campaign_daily
UNION ALL SELECT 'outreach_campaign_rank_weekly', count(*) FROM outreach_campaign_rank_weekly
UNION ALL SELECT 'calendar_dim', count(*) FROM calendar_dim
UNION ALL SELECT 'linkedin_account_dim', count(*) FROM linkedin_dims WHERE dimension = 'account'
UNION ALL SELECT 'linkedin_content_dim', count(*) FROM linkedin_dims WHERE dimension = 'content'
UNION ALL SELECT 'outreach_account_dim', count(DISTINCT external_account_id) FROM outreach_dims
UNION ALL SELECT 'outreach_campaign_dim', count(*) FROM outreach_dims
