"""Named video queries. Each takes a SparkSession and the folder containing the raw tables.

Queries that write data use a new warehouse or folder in the shared scratch space; the underlying jobs
accept a caller-supplied destination.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.defaults import AS_OF, SECOND_LOAD_FROM
from reachmart.operators.picking import top_n_per_group
from reachmart.plans.video import (
    catalogue,
    daily,
    facts,
    quality,
    reports,
    summaries,
    tags,
    trends,
    windows,
)
from reachmart.plans.video.reports import BULK, PER_VIDEO
from reachmart.scratch import materialize, new_scratch_path
from reachmart.session import run_concurrently
from reachmart.sources.database import Database
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import Warehouse
from reachmart.warehouse.tables import (
    CALENDAR_DIM,
    CHANNEL_DAILY,
    CHANNEL_DIM,
    VIDEO_DAILY,
    VIDEO_DIM,
)

log = logging.getLogger(__name__)


def channel_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record of each account's own channel. Log a warning if any lookup found no channel."""
    if empty_count := empty_channel_responses(spark, folder).count():
        log.warning(
            "%d successful responses hold no channel; empty_channel_responses lists them",
            empty_count,
        )
    return catalogue.channel_dim(RawTables(spark, folder))


def empty_channel_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful own-channel lookups with no result, so that their accounts can be reauthorised."""
    return catalogue.find_responses_without_channel(RawTables(spark, folder))


def playlist_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's deduplicated uploads, numbered in playlist order across all pages."""
    return catalogue.build_playlist_videos(RawTables(spark, folder))


def video_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record of every listed video, with its duration, tags, language and live flag."""
    return catalogue.video_dim(RawTables(spark, folder))


def _plan_backfill_windows(raw: RawTables, as_of: date, by_month: bool) -> DataFrame:
    return windows.plan_windows(
        catalogue.channel_dim(raw),
        catalogue.video_dim(raw, ["publish_date"]),
        as_of,
        by_month,
    )


def month_windows(
    spark: SparkSession, folder: str, as_of: date = AS_OF, by_month: bool = True
) -> DataFrame:
    """Return monthly backfill windows per channel, with the number of videos published by each window's end."""
    return _plan_backfill_windows(RawTables(spark, folder), as_of, by_month)


def backfill_range(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return a single backfill window per channel, covering its full history."""
    return month_windows(spark, folder, as_of, by_month=False)


def calendar_dim(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the shared calendar dimension, from the earliest backfill date through ``as_of``."""
    return windows.build_covering_calendar(backfill_range(spark, folder, as_of))


def pending_windows(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the video-month pairs that still need a core report fetched, with their failed attempt counts."""
    raw = RawTables(spark, folder)
    videos = materialize(catalogue.video_dim(raw, ["publish_date"]), "videos")
    return windows.find_unfetched_pairs(
        raw,
        videos,
        windows.plan_windows(catalogue.channel_dim(raw), videos, as_of),
        as_of,
    )


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reports as typed rows, keeping the latest pull per mode, channel, video, family and day."""
    return reports.get_latest_pulls(
        reports.read_report_pulls(RawTables(spark, folder), F.lit(True))
    )


def report_slice(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 1, 15),
    last: date = date(2025, 2, 14),
    metrics: Sequence[str] = ("views", "likes", "subscribers_gained"),
    channel_id: str | None = None,
    video_id: str | None = None,
) -> DataFrame:
    """Query the landed reports for a date range, returning one row per day and metric."""
    return reports.get_report_slice(
        RawTables(spark, folder), first, last, metrics, channel_id, video_id
    )


def video_daily_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily views, watch time, impressions and engagement per catalogued video, from per-video reports."""
    return daily.read_catalogued_days(RawTables(spark, folder)).drop("publish_date")


def video_daily_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily views, watch time, impressions and engagement for every video in the bulk reports."""
    return daily.read_video_days(RawTables(spark, folder), BULK)


def channel_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return views, watch hours and subscriber gains, losses and net change per channel and reported day."""
    return daily.reported_channel_days(RawTables(spark, folder))


def videos_published_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily channel fact with the number of videos published on each day."""
    raw = RawTables(spark, folder)
    return daily.with_videos_published(
        daily.reported_channel_days(raw), catalogue.video_dim(raw, ["publish_date"])
    )


def video_rank_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's top ten and bottom ten videos per week, for seven metrics."""
    return daily.rank_weekly(daily.read_catalogued_days(RawTables(spark, folder)))


def video_quarantine(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily video rows that a backfill would quarantine, with the values that don't fit their columns."""
    candidates = facts.build_backfill_candidates(RawTables(spark, folder), as_of)
    return candidates.filter(F.isnotnull("reason")).select(
        *facts.REJECTED_VIDEO_DAYS.schema.names
    )


def upsert_date(
    spark: SparkSession,
    folder: str,
    since: datetime = SECOND_LOAD_FROM,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the calendar as of ``since``, upsert the full calendar through ``as_of`` and return the changes."""
    raw = RawTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    initial, _ = raw.split_at(since)
    warehouse.load(
        CALENDAR_DIM,
        windows.build_covering_calendar(
            _plan_backfill_windows(initial, since.date(), by_month=False)
        ),
    )
    return warehouse.load_and_compare(CALENDAR_DIM, calendar_dim(spark, folder, as_of))


def upsert_channel(
    spark: SparkSession, folder: str, since: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the channels crawled from ``since`` onwards and return the changes. Missing channels are retained."""
    initial, incremental = RawTables(spark, folder).split_at(since)
    warehouse = Warehouse.scratch(spark)
    warehouse.load(CHANNEL_DIM, catalogue.channel_dim(initial))
    return warehouse.load_and_compare(
        CHANNEL_DIM, catalogue.channel_dim(incremental)
    ).drop("user_id")


def upsert_video(
    spark: SparkSession, folder: str, since: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the videos crawled from ``since`` onwards and return the changes. Removed videos are retained."""
    initial, incremental = RawTables(spark, folder).split_at(since)
    warehouse = Warehouse.scratch(spark)
    warehouse.load(VIDEO_DIM, catalogue.video_dim(initial))
    return warehouse.load_and_compare(VIDEO_DIM, catalogue.video_dim(incremental))


def upsert_channel_daily(
    spark: SparkSession, folder: str, since: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert channel reports from ``since`` onwards and return the changes. IDs and publish counts are preserved."""
    raw = RawTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    initial, incremental = map(daily.reported_channel_days, raw.split_at(since))
    warehouse.load(
        CHANNEL_DAILY,
        daily.with_videos_published(
            initial, catalogue.video_dim(raw, ["publish_date"])
        ),
    )
    return warehouse.load_and_compare(CHANNEL_DAILY, daily.with_date_id(incremental))


def database_publish(
    spark: SparkSession, folder: str, since: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Publish the channel fact from the pulls before ``since``, then from all pulls, and read the table back.

    Writes to the database named in the session config. A local session without that setting uses a
    new embedded database.
    """
    raw = RawTables(spark, folder)
    database = Database.configured_or_embedded(spark)
    for snapshot in (raw.split_at(since)[0], raw):
        database.publish(
            CHANNEL_DAILY, daily.with_date_id(daily.reported_channel_days(snapshot))
        )
    return database.read(CHANNEL_DAILY)


def incomplete_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report requests that need refetching, with the first missing page of each."""
    return quality.find_incomplete_reports(RawTables(spark, folder))


def playlist_chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each playlist's pagination is complete, cyclic or broken, and the token to resume from."""
    return quality.walk_playlists(RawTables(spark, folder))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return days whose views were restated by a later pull. A backfill of closed months misses these."""
    return quality.find_restatements(RawTables(spark, folder))


def report_mode_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily video rows that differ between per-video and bulk reports, to check before switching modes."""
    raw = RawTables(spark, folder)
    compared_columns = ["channel_id", "video_id", "date", *quality.COMPARED_MEASURES]
    per_video, bulk = run_concurrently(
        spark,
        lambda: materialize(
            daily.read_catalogued_days(raw).select(*compared_columns), PER_VIDEO
        ),
        lambda: materialize(
            daily.read_video_days(raw, BULK).select(*compared_columns), BULK
        ),
    )
    return quality.reconcile_modes(per_video, bulk)


def channel_video_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each channel's reported monthly views against the sum of its videos' views."""
    raw = RawTables(spark, folder)
    inputs = run_concurrently(
        spark,
        lambda: daily.reported_channel_days(raw),
        lambda: daily.read_catalogued_days(raw, ["core"]),
    )
    return quality.reconcile_channels(*inputs)


def video_star_view(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the video fact joined to its dimensions, and register it as the temp view ``video_star_view``."""
    view = summaries.star_view(
        *summaries.build_star_tables(RawTables(spark, folder), as_of)
    )
    view.createOrReplaceTempView("video_star_view")
    return view


def video_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up video KPIs at five levels, from channel and month to the grand total."""
    return summaries.compute_kpi_rollup(
        daily.read_catalogued_days(RawTables(spark, folder))
    )


def content_length_performance(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate video metrics by channel, month, content length and live flag."""
    return summaries.compute_length_performance(
        facts.build_backfill_rows(
            RawTables(spark, folder), as_of, ["core", "engagement"]
        )
    )


def approx_view_percentiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the approximate p50, p90 and p99 of daily views per content length and month."""
    return summaries.compute_view_percentiles(
        facts.build_backfill_rows(RawTables(spark, folder), as_of, ["core"])
    )


def approx_active_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of viewed videos at four levels, from stored monthly HyperLogLog sketches."""
    warehouse = Warehouse.scratch(spark)
    video_days = daily.read_catalogued_days(RawTables(spark, folder), ["core"])
    warehouse.load(
        summaries.ACTIVE_VIDEO_SKETCHES, summaries.active_video_sketches(video_days)
    )
    return summaries.active_videos(warehouse.read(summaries.ACTIVE_VIDEO_SKETCHES))


def channel_rolling_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily series per channel, with 7-day and 28-day views and cumulative subscriber change."""
    return trends.compute_rolling_trend(channel_daily_metrics(spark, folder))


def video_launch_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how quickly each video accumulated views after publication."""
    return trends.compute_launch_curve(
        daily.read_catalogued_days(RawTables(spark, folder), ["core"])
    )


def video_view_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return days on which a video with enough history had at least five times its trailing average views."""
    return trends.detect_view_spikes(
        daily.read_catalogued_days(RawTables(spark, folder), ["core"])
    )


def leaderboard_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's streaks of consecutive weeks in its channel's top ten, per metric."""
    return trends.find_leaderboard_streaks(video_rank_weekly(spark, folder))


def tag_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return video and channel counts, views, engagement and the most viewed video per tag."""
    raw = RawTables(spark, folder)
    videos, video_days = run_concurrently(
        spark,
        lambda: materialize(
            catalogue.video_dim(raw, ["publish_date", "tags"]), "videos"
        ),
        lambda: daily.read_video_days(raw, PER_VIDEO, ["core", "engagement"]),
    )
    return tags.tag_performance(videos, daily.filter_eligible_days(video_days, videos))


def tag_topic_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tags into topics by co-occurrence."""
    return tags.group_tags_by_topic(
        catalogue.video_dim(RawTables(spark, folder), ["tags"])
    )
