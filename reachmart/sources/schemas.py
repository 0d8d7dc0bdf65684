"""Explicit schemas for the raw tables, so that an empty input still has its columns.

A response table has one row per landed API response: the request parameters, then the payload as ``body``.
Numeric fields in a body are typed as strings, so that one malformed value doesn't invalidate the whole response.
"""

_RESPONSE_COLUMNS = "response_id bigint, pulled_at timestamp, http_status int"
_RECORD_COLUMNS = "record_id bigint, pulled_at timestamp"

RESPONSE_TABLES = {
    "channel_responses": f"""
        {_RESPONSE_COLUMNS}, user_id bigint, lookup string, handle string,
        body struct<items array<struct<
            id string,
            snippet struct<
                title string, publishedAt string, country string, customUrl string,
                description string, channelId string>,
            statistics struct<subscriberCount string, videoCount string, viewCount string>,
            brandingSettings struct<image struct<bannerExternalUrl string>>,
            contentDetails struct<relatedPlaylists struct<uploads string>>>>>""",
    "playlist_pages": f"""
        {_RESPONSE_COLUMNS}, playlist_id string, page_no int, page_token string,
        body struct<nextPageToken string, items array<struct<contentDetails struct<videoId string>>>>""",
    "video_responses": f"""
        {_RESPONSE_COLUMNS}, channel_id string,
        body struct<items array<struct<
            id string,
            snippet struct<
                title string, description string, publishedAt string, defaultLanguage string,
                defaultAudioLanguage string, categoryId string, liveBroadcastContent string,
                tags array<string>, thumbnails struct<high struct<url string>>>,
            contentDetails struct<duration string>,
            status struct<privacyStatus string>,
            statistics struct<viewCount string, likeCount string, commentCount string>,
            liveStreamingDetails struct<
                scheduledStartTime string, actualStartTime string, actualEndTime string>>>>""",
    "report_pages": f"""
        {_RESPONSE_COLUMNS}, request_id bigint, page_no int, channel_id string, video_id string,
        family string, start_date date, end_date date,
        body struct<columnHeaders array<struct<name string>>, rows array<array<string>>, nextPageToken string>""",
    "mail_accounts": f"{_RESPONSE_COLUMNS}, user_id bigint, body struct<account_name string, email string>",
    "mail_list_pages": f"""
        {_RESPONSE_COLUMNS}, user_id bigint, page_offset int,
        body struct<lists array<struct<id string, name string, date_created string>>>""",
    "mail_growth_responses": f"""
        {_RESPONSE_COLUMNS}, user_id bigint, list_id string,
        body struct<history array<struct<
            month string, existing string, subscribed string, unsubscribed string, cleaned string>>>""",
    "mail_campaign_pages": f"""
        {_RESPONSE_COLUMNS}, user_id bigint, page_offset int,
        body struct<campaigns array<struct<
            id string, type string, status string, send_time string, campaign_title string, archive_url string,
            settings struct<title string, subject_line string, from_name string, reply_to string>,
            recipients struct<list_id string>>>>""",
    "mail_reports": f"{_RESPONSE_COLUMNS}, user_id bigint, requested_id string, body string",
}

DAILY_TABLES = {
    "social_profile_days": f"""
        {_RECORD_COLUMNS}, platform string, user_id bigint, profile_id string, profile_name string,
        profile_url string, metric_date date, followers_total bigint, profile_views bigint""",
    "social_post_days": f"""
        {_RECORD_COLUMNS}, platform string, user_id bigint, profile_id string, post_id string, title string,
        description string, post_url string, metric_date date, impressions bigint, reach bigint,
        post_clicks bigint, likes bigint, comments string, shares bigint, reposts bigint,
        profile_views_from_post bigint""",
    "outreach_days": f"""
        {_RECORD_COLUMNS}, user_id bigint, external_account_id string, account_name string,
        external_campaign_id string, campaign_name string, status string, start_date date, end_date date,
        metric_date date, invites_sent bigint, invites_accepted bigint, messages_sent bigint,
        messages_responded bigint, profiles_viewed bigint, positive_replies bigint, negative_replies bigint""",
}

RAW_TABLES = RESPONSE_TABLES | DAILY_TABLES
