"""Build daily video and channel metrics and the weekly leaderboard from decoded reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import date_key, week_start
from reachmart.functions.numbers import (
    to_count,
    exact_ratio,
    round_half_even,
    or_zero,
    weighted_sums,
)
from reachmart.operators.joins import lookup
from reachmart.operators.leaderboard import METRIC_VALUE_TYPE, TOP_N, leaderboard
from reachmart.plans.video import catalogue, reports
from reachmart.plans.video.reports import FAMILY_METRICS, ROW_VERSION, VIDEO_FAMILIES
from reachmart.sources.raw import RawTables


def _minutes_to_hours(minutes_col: str) -> Column:
    return round_half_even(or_zero(minutes_col) / 60, 2)


def sum_watch_hours() -> Column:
    """Sum daily watch hours as two-place decimals to avoid floating-point error."""
    return (
        F.sum(F.col("watch_time_hours").cast("decimal(14,2)"))
        .cast("decimal(22,2)")
        .alias("watch_time_hours")
    )


@cache
def _latest_family_metrics(family: str) -> Column:
    version = F.when(F.col("family") == family, F.struct(*ROW_VERSION))
    return F.max_by(F.struct(*FAMILY_METRICS[family]), version).alias(family)


@cache
def _video_measure_columns() -> tuple[Column, ...]:
    """Return the cleaned video measure columns. Missing values default to 0, except for retention.

    Retention arrives as either a fraction or a percentage. Values up to 1 are treated as fractions, so an actual
    0.8% is misread as 80%.
    """
    avg_view_percentage = F.col("core.average_view_percentage")
    likes, comments, shares = (
        to_count(f"engagement.{name}") for name in ("likes", "comments", "shares")
    )
    return (
        to_count("core.views").alias("views"),
        _minutes_to_hours("core.estimated_minutes_watched").alias("watch_time_hours"),
        round_half_even(or_zero("core.average_view_duration"), 2).alias(
            "avg_view_duration"
        ),
        to_count("impressions.video_thumbnail_impressions").alias("impressions"),
        round_half_even(
            or_zero("impressions.video_thumbnail_impressions_click_rate"), 4
        ).alias("impression_ctr"),
        round_half_even(
            F.when(avg_view_percentage > 1, avg_view_percentage / 100).otherwise(
                avg_view_percentage
            ),
            4,
        ).alias("retention_rate"),
        likes.alias("likes"),
        comments.alias("comments"),
        shares.alias("shares"),
        (likes + comments + shares).alias("engagements_total"),
        to_count("engagement.subscribers_gained").alias("subscribers_gained"),
    )


def merge_report_families(pulls_df: DataFrame) -> DataFrame:
    """Merge the pulls of one report mode into one cleaned row per channel, video and day with a core report.

    A single aggregation selects the latest pull of each family and pivots the families into columns.
    """
    return clean_video_measures(
        pulls_df.groupBy("video_id", "channel_id", "date").agg(
            *map(_latest_family_metrics, VIDEO_FAMILIES)
        )
    )


def clean_video_measures(family_metrics_df: DataFrame) -> DataFrame:
    """Return cleaned measures for each day with a core report. Expects one struct column per report family."""
    return family_metrics_df.filter(F.isnotnull("core")).select(
        "video_id", "channel_id", "date", *_video_measure_columns()
    )


def read_video_days(
    raw: RawTables, mode: str, families: Sequence[str] = VIDEO_FAMILIES
) -> DataFrame:
    """Apply ``merge_report_families`` to all ingested reports of a mode. Omitted families are not read and default to 0."""
    return merge_report_families(
        reports.read_report_pulls(raw, reports.video_page_filter(mode, families))
    )


def filter_eligible_days(daily_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Join daily rows to the catalogued videos, keeping dates from each video's publication month onward."""
    joined_df = lookup(
        daily_df,
        videos_df.filter(F.isnotnull("publish_date")),
        ["video_id", "channel_id"],
    )
    return joined_df.filter(F.col("publish_date") <= F.last_day("date"))


def read_catalogued_days(
    raw: RawTables, families: Sequence[str] = VIDEO_FAMILIES, *attributes: str
) -> DataFrame:
    """Read eligible daily rows from all per-video reports, with each video's ``publish_date`` and other ``attributes``."""
    videos_df = catalogue.video_dim(raw, ["publish_date", *attributes])
    return filter_eligible_days(
        read_video_days(raw, reports.PER_VIDEO, families), videos_df
    )


def build_channel_days(pulls_df: DataFrame) -> DataFrame:
    """Build one row per channel and reported day from pulls of the channel report family."""
    metrics_struct = F.struct(*FAMILY_METRICS[reports.CHANNEL])
    return clean_channel_measures(
        reports.get_latest_pulls(pulls_df).withColumn(reports.CHANNEL, metrics_struct)
    )


def clean_channel_measures(family_metrics_df: DataFrame) -> DataFrame:
    """Return cleaned measures for each day with a channel report. Expects the report in a struct column."""
    gained = to_count("channel.subscribers_gained")
    lost = to_count("channel.subscribers_lost")
    return family_metrics_df.filter(F.isnotnull(reports.CHANNEL)).select(
        "channel_id",
        "date",
        to_count("channel.views").alias("channel_views"),
        _minutes_to_hours("channel.estimated_minutes_watched")
        .try_cast("decimal(12,2)")
        .alias("channel_watch_time_hours"),
        gained.alias("channel_subscribers_gained"),
        lost.alias("channel_subscribers_lost"),
        (gained - lost).alias("channel_subscribers_net_change"),
    )


def reported_channel_days(raw: RawTables) -> DataFrame:
    return build_channel_days(
        reports.read_report_pulls(raw, reports.channel_page_filter())
    )


def with_date_id(daily_df: DataFrame) -> DataFrame:
    """Replace ``date`` with the date dimension key ``date_id``."""
    return daily_df.withColumn("date", date_key("date")).withColumnRenamed(
        "date", "date_id"
    )


def with_videos_published(daily_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Add the number of videos published per channel and day."""
    publish_counts_df = videos_df.groupBy(
        "channel_id", F.col("publish_date").alias("date")
    ).count()
    joined_df = daily_df.join(publish_counts_df, ["channel_id", "date"], "left")
    return with_date_id(
        joined_df.withColumn("channel_videos_published", or_zero("count")).drop("count")
    )


def rank_weekly(daily_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top and bottom videos per channel and week. CTR is weighted by impressions and retention by views."""
    weekly_df = daily_df.groupBy(
        "video_id",
        "channel_id",
        date_key(week_start("date")).alias("week_start_date_id"),
    ).agg(
        F.sum("views").alias("views"),
        sum_watch_hours(),
        F.sum("engagements_total").alias("engagements_total"),
        exact_ratio(
            F.sum("engagements_total"), F.sum("views"), METRIC_VALUE_TYPE
        ).alias("engagement_rate"),
        exact_ratio(
            *weighted_sums("impression_ctr", "impressions", 4), METRIC_VALUE_TYPE
        ).alias("impression_ctr"),
        exact_ratio(
            *weighted_sums("retention_rate", "views", 4), METRIC_VALUE_TYPE
        ).alias("retention_rate"),
        F.sum("subscribers_gained").alias("subscribers_gained"),
    )
    group_cols = ["week_start_date_id", "channel_id"]
    entity_cols = ["video_id"]
    metrics = {
        name: name
        for name in weekly_df.columns
        if name not in (*group_cols, *entity_cols)
    }
    return leaderboard(weekly_df, group_cols, entity_cols, metrics, top_n)
