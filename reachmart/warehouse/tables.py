"""Definitions of the 25 dimension and fact tables in the star schema."""

from reachmart.warehouse.table import Table

_CALENDAR_FK = "calendar_dim.date_id"
_USER_FK = "user_dim.user_id"
_RANK_COLUMNS = """metric_name varchar(50) not null, metric_value decimal(18,4) not null,
    rank_desc int not null, rank_asc int not null"""

CALENDAR_DIM = Table(
    "shared",
    "calendar_dim",
    """date_id int not null, date date not null, year int, quarter int, month int, month_name varchar(20),
    week_of_year int, iso_week int, week_start_date date, week_end_date date, day_of_month int,
    day_of_week int, day_name varchar(20), is_weekend boolean, is_holiday boolean, holiday_name varchar(50)""",
    key=("date_id",),
    unique=("date",),
)
USER_DIM = Table(
    "shared",
    "user_dim",
    "user_id bigint not null, user_name varchar(255), user_email varchar(255)",
    key=("user_id",),
)

CHANNEL_DIM = Table(
    "video",
    "channel_dim",
    """channel_id varchar(255) not null, channel_name varchar(255), category varchar(255), created_at date,
    country varchar(2), subscriber_count bigint, total_videos bigint, is_verified boolean,
    custom_url varchar(100), description string, banner_url varchar(500), user_id bigint""",
    key=("channel_id",),
)
VIDEO_DIM = Table(
    "video",
    "video_dim",
    """video_id varchar(255) not null, channel_id varchar(255) not null, title varchar(200), description string,
    publish_date date, duration_seconds bigint, tags string, thumbnail_url varchar(500), language varchar(10),
    is_monetized boolean, category_id varchar(255), privacy_status varchar(20), is_live boolean""",
    key=("video_id",),
    parents={"channel_id": "channel_dim.channel_id"},
)
CONTENT_LENGTH_DIM = Table(
    "video",
    "content_length_dim",
    "content_length_category varchar(255) not null, definition varchar(255)",
    key=("content_length_category",),
)
VIDEO_DAILY = Table(
    "video",
    "video_daily",
    """id bigint not null, video_id varchar(255) not null, channel_id varchar(255) not null, date_id int not null,
    content_length_category varchar(255), views bigint, unique_views bigint, watch_time_hours decimal(12,2),
    avg_view_duration decimal(8,2), impressions bigint, impression_ctr double, likes bigint, comments bigint,
    shares bigint, engagements_total bigint, retention_rate decimal(5,4), subscribers_gained bigint,
    is_live boolean""",
    key=("video_id", "date_id"),
    dated_by="date_id",
    identity="id",
    insert_only=("unique_views",),
    parents={
        "video_id": "video_dim.video_id",
        "channel_id": "channel_dim.channel_id",
        "date_id": _CALENDAR_FK,
        "content_length_category": "content_length_dim.content_length_category",
    },
)
CHANNEL_DAILY = Table(
    "video",
    "channel_daily",
    """id bigint not null, channel_id varchar(255) not null, date_id int not null, channel_views bigint,
    channel_watch_time_hours decimal(12,2), channel_subscribers_gained bigint, channel_subscribers_lost bigint,
    channel_subscribers_net_change bigint, channel_videos_published bigint""",
    key=("channel_id", "date_id"),
    dated_by="date_id",
    identity="id",
    insert_only=("channel_videos_published",),
    parents={"channel_id": "channel_dim.channel_id", "date_id": _CALENDAR_FK},
)
VIDEO_RANK_WEEKLY = Table(
    "video",
    "video_rank_weekly",
    f"""id bigint not null, video_id varchar(255) not null, channel_id varchar(255) not null,
    week_start_date_id int not null, {_RANK_COLUMNS}""",
    key=("video_id", "week_start_date_id", "metric_name"),
    dated_by="week_start_date_id",
    identity="id",
    parents={
        "video_id": "video_dim.video_id",
        "channel_id": "channel_dim.channel_id",
        "week_start_date_id": _CALENDAR_FK,
    },
)

AUDIENCE_DIM = Table(
    "email",
    "audience_dim",
    """audience_id bigint not null, user_id bigint not null, mailchimp_list_id varchar(50) not null,
    audience_name varchar(255), created_at timestamp""",
    key=("audience_id",),
    unique=("mailchimp_list_id",),
)
CAMPAIGN_DIM = Table(
    "email",
    "campaign_dim",
    """campaign_id bigint not null, user_id bigint not null, mailchimp_campaign_id varchar(50) not null,
    campaign_name varchar(255), campaign_type varchar(50), status string, send_time timestamp,
    subject_line varchar(255), from_name varchar(255), reply_to varchar(255), archive_url varchar(500)""",
    key=("campaign_id",),
    unique=("mailchimp_campaign_id",),
)
_AUDIENCE_MONTH_FKS = {
    "month_start_date_id": _CALENDAR_FK,
    "user_id": _USER_FK,
    "audience_id": "audience_dim.audience_id",
}
AUDIENCE_MONTHLY = Table(
    "email",
    "audience_monthly",
    """audience_monthly_id bigint not null, month_start_date_id int not null, user_id bigint not null,
    audience_id bigint not null, subscribers_total bigint, subscribers_netchange bigint, new_subscribers bigint,
    unsubscribes bigint, cleaned bigint""",
    key=("audience_monthly_id",),
    dated_by="month_start_date_id",
    parents=_AUDIENCE_MONTH_FKS,
)
CAMPAIGN_DELIVERY_RATES = Table(
    "email",
    "campaign_delivery_rates",
    """campaign_id bigint not null, month_start_date_id int not null, user_id bigint not null,
    audience_id bigint not null, emails_sent bigint, opens_total bigint, unique_opens bigint, clicks_total bigint,
    unique_clicks bigint, bounces_hard bigint, bounces_soft bigint, unsubscribes bigint, abuse_reports bigint,
    emails_delivered bigint, open_rate decimal(9,6), click_rate decimal(9,6), click_to_open_rate decimal(9,6)""",
    key=("campaign_id",),
    dated_by="month_start_date_id",
    parents={**_AUDIENCE_MONTH_FKS, "campaign_id": "campaign_dim.campaign_id"},
)
CAMPAIGN_RANK_MONTHLY = Table(
    "email",
    "campaign_rank_monthly",
    f"""campaign_rank_monthly_id bigint not null, month_start_date_id int not null, user_id bigint not null,
    audience_id bigint not null, campaign_id bigint not null, {_RANK_COLUMNS}""",
    key=("campaign_id", "metric_name"),
    dated_by="month_start_date_id",
    identity="campaign_rank_monthly_id",
    parents={**_AUDIENCE_MONTH_FKS, "campaign_id": "campaign_dim.campaign_id"},
)

LINKEDIN_ACCOUNT_DIM = Table(
    "linkedin",
    "linkedin_account_dim",
    """account_id bigint not null, external_account_id varchar(255) not null, account_name varchar(255),
    account_url varchar(500)""",
    key=("external_account_id",),
    identity="account_id",
)
LINKEDIN_CONTENT_DIM = Table(
    "linkedin",
    "linkedin_content_dim",
    """content_id bigint not null, external_content_id varchar(255) not null, title varchar(500),
    description string, url varchar(1000)""",
    key=("external_content_id",),
    identity="content_id",
)
_LINKEDIN_POST_FKS = {
    "account_id": "linkedin_account_dim.account_id",
    "content_id": "linkedin_content_dim.content_id",
}
LINKEDIN_ACCOUNT_DAILY = Table(
    "linkedin",
    "linkedin_account_daily",
    """id bigint not null, account_id bigint not null, external_account_id string not null, date_id int not null,
    user_id bigint, followers_total bigint, followers_net_change bigint, profile_views bigint""",
    key=("external_account_id", "date_id"),
    dated_by="date_id",
    identity="id",
    parents={"account_id": "linkedin_account_dim.account_id", "date_id": _CALENDAR_FK},
)
LINKEDIN_POST_DAILY = Table(
    "linkedin",
    "linkedin_post_daily",
    """id bigint not null, account_id bigint not null, content_id bigint not null,
    external_account_id string not null, external_content_id string not null, date_id int not null,
    user_id bigint, impressions bigint, reach bigint, clicks bigint, likes bigint, comments bigint, shares bigint,
    reposts bigint, engagements_total bigint, profile_views_from_post bigint""",
    key=("external_content_id", "external_account_id", "date_id"),
    dated_by="date_id",
    identity="id",
    parents={
        **_LINKEDIN_POST_FKS,
        "external_account_id": "linkedin_account_dim.external_account_id",
        "date_id": _CALENDAR_FK,
    },
)
LINKEDIN_POST_RANK_WEEKLY = Table(
    "linkedin",
    "linkedin_post_rank_weekly",
    f"""id bigint not null, week_start_date_id int not null, account_id bigint not null, content_id bigint not null,
    external_account_id string not null, external_content_id string not null, {_RANK_COLUMNS}""",
    key=(
        "external_content_id",
        "external_account_id",
        "week_start_date_id",
        "metric_name",
    ),
    dated_by="week_start_date_id",
    identity="id",
    parents={
        **_LINKEDIN_POST_FKS,
        "external_account_id": "linkedin_account_dim.external_account_id",
        "week_start_date_id": _CALENDAR_FK,
    },
)

FACEBOOK_PAGE_DAILY = Table(
    "facebook",
    "facebook_page_daily",
    """page_id string not null, date_id int not null, user_id bigint not null, page_followers_total bigint,
    page_followers_netchange bigint, profile_views bigint""",
    key=("page_id", "date_id"),
    dated_by="date_id",
    parents={"date_id": _CALENDAR_FK, "user_id": _USER_FK},
)
FACEBOOK_POST_DAILY = Table(
    "facebook",
    "facebook_post_daily",
    """post_id string not null, date_id int not null, user_id bigint not null, page_id string not null,
    post_impressions bigint, post_reach bigint, post_clicks bigint, post_reactions_total bigint,
    post_comments bigint, post_shares bigint, post_engagements_total bigint""",
    key=("post_id", "date_id"),
    dated_by="date_id",
    parents={
        "date_id": _CALENDAR_FK,
        "user_id": _USER_FK,
        "page_id": "facebook_page_daily.page_id",
    },
)
FACEBOOK_POST_RANK_WEEKLY = Table(
    "facebook",
    "facebook_post_rank_weekly",
    f"""week_start_date_id int not null, user_id bigint not null, page_id string not null,
    post_id string not null, {_RANK_COLUMNS}""",
    key=("post_id", "page_id", "user_id", "week_start_date_id", "metric_name"),
    dated_by="week_start_date_id",
    parents={
        "week_start_date_id": _CALENDAR_FK,
        "user_id": _USER_FK,
        "page_id": "facebook_page_daily.page_id",
    },
)

OUTREACH_ACCOUNT_DIM = Table(
    "outreach",
    "outreach_account_dim",
    "account_id bigint not null, external_account_id varchar(255) not null, account_name varchar(255)",
    key=("external_account_id",),
    identity="account_id",
)
OUTREACH_CAMPAIGN_DIM = Table(
    "outreach",
    "outreach_campaign_dim",
    """campaign_id bigint not null, account_id bigint not null, external_account_id varchar(255) not null,
    external_campaign_id varchar(255) not null, campaign_name varchar(255), status varchar(50),
    start_date_id int, end_date_id int""",
    key=("external_campaign_id", "external_account_id"),
    identity="campaign_id",
    parents={
        "account_id": "outreach_account_dim.account_id",
        "start_date_id": _CALENDAR_FK,
        "end_date_id": _CALENDAR_FK,
    },
)
_OUTREACH_CAMPAIGN_FKS = {
    "campaign_id": "outreach_campaign_dim.campaign_id",
    "account_id": "outreach_account_dim.account_id",
}
OUTREACH_CAMPAIGN_DAILY = Table(
    "outreach",
    "outreach_campaign_daily",
    """id bigint not null, campaign_id bigint not null, account_id bigint not null,
    external_account_id string not null, external_campaign_id string not null, date_id int not null,
    user_id bigint, invites_sent bigint, invites_accepted bigint, messages_sent bigint, messages_responded bigint,
    profiles_viewed bigint, positive_replies bigint, negative_replies bigint, acceptance_rate decimal(8,4),
    response_rate decimal(8,4)""",
    key=("external_campaign_id", "external_account_id", "date_id"),
    dated_by="date_id",
    identity="id",
    parents={**_OUTREACH_CAMPAIGN_FKS, "date_id": _CALENDAR_FK},
)
OUTREACH_CAMPAIGN_RANK_WEEKLY = Table(
    "outreach",
    "outreach_campaign_rank_weekly",
    f"""id bigint not null, week_start_date_id int not null, account_id bigint not null, campaign_id bigint not null,
    external_account_id string not null, external_campaign_id string not null, {_RANK_COLUMNS}""",
    key=(
        "external_campaign_id",
        "external_account_id",
        "week_start_date_id",
        "metric_name",
    ),
    dated_by="week_start_date_id",
    identity="id",
    parents={**_OUTREACH_CAMPAIGN_FKS, "week_start_date_id": _CALENDAR_FK},
)

STAR_SCHEMA = (
    CALENDAR_DIM,
    USER_DIM,
    CHANNEL_DIM,
    VIDEO_DIM,
    CONTENT_LENGTH_DIM,
    VIDEO_DAILY,
    CHANNEL_DAILY,
    VIDEO_RANK_WEEKLY,
    AUDIENCE_DIM,
    CAMPAIGN_DIM,
    AUDIENCE_MONTHLY,
    CAMPAIGN_DELIVERY_RATES,
    CAMPAIGN_RANK_MONTHLY,
    LINKEDIN_ACCOUNT_DIM,
    LINKEDIN_CONTENT_DIM,
    LINKEDIN_ACCOUNT_DAILY,
    LINKEDIN_POST_DAILY,
    LINKEDIN_POST_RANK_WEEKLY,
    FACEBOOK_PAGE_DAILY,
    FACEBOOK_POST_DAILY,
    FACEBOOK_POST_RANK_WEEKLY,
    OUTREACH_ACCOUNT_DIM,
    OUTREACH_CAMPAIGN_DIM,
    OUTREACH_CAMPAIGN_DAILY,
    OUTREACH_CAMPAIGN_RANK_WEEKLY,
)
