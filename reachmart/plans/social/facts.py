"""Daily profile and post facts and weekly leaderboards. LinkedIn and Facebook share the same raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.dates import date_key, date_from_key, week_start
from reachmart.functions.numbers import exact_ratio, parse_count, sum_columns
from reachmart.functions.text import is_non_empty
from reachmart.operators.leaderboard import METRIC_VALUE_TYPE, TOP_N, leaderboard
from reachmart.operators.picking import get_latest_records
from reachmart.sources.raw import RECORD_VERSION, RawTables

LINKEDIN, FACEBOOK = "linkedin", "facebook"
PLATFORMS = (LINKEDIN, FACEBOOK)

PROFILE_KEY = ("profile_id", "platform")


def extract_profile_pulls(
    records_df: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Return the pulls for the given platforms that have a profile ID and a metric date."""
    valid_df = records_df.filter(
        F.col("platform").isin(*platforms)
        & is_non_empty("profile_id")
        & F.isnotnull("metric_date")
    )
    return valid_df.select(
        *PROFILE_KEY,
        date_key("metric_date").alias("date_id"),
        "user_id",
        "followers_total",
        "profile_views",
        *RECORD_VERSION,
    )


def get_latest_profile_pulls(pulls: DataFrame) -> DataFrame:
    return get_latest_records(pulls, [*PROFILE_KEY, "date_id"], RECORD_VERSION)


def with_follower_change(daily_df: DataFrame) -> DataFrame:
    """Add the net follower change since the profile's previous row. Assumes at most one row per profile and day."""
    previous_followers = F.lag("followers_total").over(
        Window.partitionBy(*PROFILE_KEY).orderBy("date_id")
    )
    return daily_df.withColumn(
        "followers_net_change", F.col("followers_total") - previous_followers
    )


def build_profile_daily(raw: RawTables, platform: str) -> DataFrame:
    """Return the latest pull per profile and day, with the net follower change."""
    return with_follower_change(
        get_latest_profile_pulls(
            extract_profile_pulls(raw.read("social_profile_days"), [platform])
        )
    )


def extract_post_pulls(
    records_df: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Return pulls that have a profile ID, post ID and metric date. Reposts count as engagements only for LinkedIn."""
    valid_df = records_df.filter(
        F.col("platform").isin(*platforms)
        & is_non_empty("profile_id")
        & is_non_empty("post_id")
        & F.isnotnull("metric_date")
    )
    pulls = valid_df.select(
        *PROFILE_KEY,
        "post_id",
        date_key("metric_date").alias("date_id"),
        "user_id",
        "impressions",
        "reach",
        F.col("post_clicks").alias("clicks"),
        "likes",
        parse_count("comments").alias("comments"),
        "shares",
        F.when(F.col("platform") == LINKEDIN, F.col("reposts")).alias("reposts"),
        "profile_views_from_post",
        *RECORD_VERSION,
    )
    return pulls.withColumn(
        "engagements_total",
        sum_columns("likes", "comments", "shares", "reposts", "clicks"),
    )


def post_days(pulls: DataFrame) -> DataFrame:
    """Return the latest pull per post and day, deduplicating per account for LinkedIn and across pages for Facebook."""
    keyed_df = pulls.withColumn(
        "account", F.when(F.col("platform") == LINKEDIN, F.col("profile_id"))
    )
    return get_latest_records(
        keyed_df, ["post_id", "date_id", "platform", "account"], RECORD_VERSION
    ).drop("account")


def linkedin_account_daily(raw: RawTables) -> DataFrame:
    return to_linkedin_account_daily(build_profile_daily(raw, LINKEDIN))


def to_linkedin_account_daily(daily_df: DataFrame) -> DataFrame:
    return daily_df.select(
        F.col("profile_id").alias("external_account_id"),
        "date_id",
        "user_id",
        "followers_total",
        "followers_net_change",
        "profile_views",
    )


def facebook_page_daily(raw: RawTables) -> DataFrame:
    return to_facebook_page_daily(build_profile_daily(raw, FACEBOOK))


def to_facebook_page_daily(daily_df: DataFrame) -> DataFrame:
    return daily_df.select(
        F.col("profile_id").alias("page_id"),
        "date_id",
        "user_id",
        F.col("followers_total").alias("page_followers_total"),
        F.col("followers_net_change").alias("page_followers_netchange"),
        "profile_views",
    )


def linkedin_post_daily(raw: RawTables) -> DataFrame:
    return post_days(
        extract_post_pulls(raw.read("social_post_days"), [LINKEDIN])
    ).select(
        F.col("profile_id").alias("external_account_id"),
        F.col("post_id").alias("external_content_id"),
        "date_id",
        "user_id",
        "impressions",
        "reach",
        "clicks",
        "likes",
        "comments",
        "shares",
        "reposts",
        "engagements_total",
        "profile_views_from_post",
    )


def facebook_post_daily(raw: RawTables) -> DataFrame:
    daily_df = post_days(
        extract_post_pulls(raw.read("social_post_days"), [FACEBOOK])
    ).withColumnRenamed("likes", "reactions_total")
    metric_cols = [
        "impressions",
        "reach",
        "clicks",
        "reactions_total",
        "comments",
        "shares",
        "engagements_total",
    ]
    return daily_df.select(
        "post_id",
        "date_id",
        "user_id",
        F.col("profile_id").alias("page_id"),
        *[F.col(name).alias(f"post_{name}") for name in metric_cols],
    )


def _rank_weekly(
    daily_df: DataFrame,
    owner_cols: Sequence[str],
    post_id_col: str,
    metric_prefix: str,
    top_n: int,
) -> DataFrame:
    """Rank posts on weekly totals. Reach is not deduplicated, so a person counts once for each day they were reached."""
    metric_cols = ["impressions", "engagements_total", "clicks", "reach"]
    week_key = date_key(week_start(date_from_key("date_id"))).alias(
        "week_start_date_id"
    )
    weekly_df = daily_df.groupBy(post_id_col, *owner_cols, week_key).agg(
        *[F.sum(f"{metric_prefix}{name}").alias(name) for name in metric_cols]
    )
    metrics = {name: name for name in metric_cols}
    metrics["engagement_rate"] = exact_ratio(
        "engagements_total", "impressions", METRIC_VALUE_TYPE
    )
    return leaderboard(
        weekly_df, ["week_start_date_id", *owner_cols], [post_id_col], metrics, top_n
    )


def rank_linkedin_posts_weekly(daily_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return _rank_weekly(
        daily_df, ["external_account_id"], "external_content_id", "", top_n
    )


def rank_facebook_posts_weekly(daily_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return _rank_weekly(daily_df, ["user_id", "page_id"], "post_id", "post_", top_n)
