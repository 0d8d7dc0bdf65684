-- One foreign-key finding of the warehouse audit.
SELECT 'facebook_post_daily', 'page_id', 'foreign_key', count(*),
    count(*) FILTER (page_id NOT IN (SELECT page_id FROM facebook_page_daily))
FROM facebook_post_daily
