-- Without the generated id.
WITH records(dimension, external_id, name, description, url, platform, pulled_at, record_id) AS (
    SELECT 'account', profile_id, profile_name, NULL, profile_url, platform, pulled_at, record_id
    FROM social_profile_days
    UNION ALL
    SELECT 'content', post_id, title, description, post_url, platform, pulled_at, record_id FROM social_post_days
)
SELECT dimension, external_id, name, description, url,
    if(min(pulled_at) OVER entity < TIMESTAMPTZ '2025-03-01 00:00:00Z', 1, 2) AS first_load
FROM records
WHERE platform = 'linkedin' AND external_id <> ''
WINDOW entity AS (PARTITION BY dimension, external_id)
QUALIFY row_number() OVER (entity ORDER BY pulled_at DESC, record_id DESC) = 1
