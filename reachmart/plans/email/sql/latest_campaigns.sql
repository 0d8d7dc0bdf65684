SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY send_time DESC, mailchimp_campaign_id))::INT AS place,
    mailchimp_campaign_id, status, send_time, campaign_name
FROM campaign_dim
QUALIFY place <= 5
