"""Dimension joins and dashboard aggregations over the daily video fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.dates import date_from_key, month_start
from reachmart.functions.numbers import sum_aggregates, weighted_mean, weighted_sums
from reachmart.operators.joins import lookup
from reachmart.plans.video import catalogue, facts, windows
from reachmart.plans.video.daily import sum_watch_hours
from reachmart.scratch import materialize
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import DASHBOARD
from reachmart.warehouse.table import Table

ACTIVE_VIDEO_SKETCHES = Table(
    DASHBOARD,
    "active_video_sketches",
    "channel_id string not null, month_start_date date not null, video_days bigint, sketch binary",
    key=("channel_id", "month_start_date"),
)

# 2^14 HyperLogLog registers give a standard error of 0.8%; small sets stay sparse and nearly exact.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

_CALENDAR_COLUMNS = (
    "date",
    "year",
    "quarter",
    "month_name",
    "iso_week",
    "week_start_date",
    "day_name",
    "is_weekend",
    "holiday_name",
)


def build_star_tables(raw: RawTables, as_of: date) -> list[DataFrame]:
    """Build the fact and dimensions for ``star_view`` from the raw tables, as a full backfill would store them."""
    videos = materialize(
        catalogue.video_dim(raw, ["title", "language", *facts.FACT_ATTRIBUTES]),
        "videos",
    )
    channels = catalogue.channel_dim(raw)
    calendar = windows.build_covering_calendar(
        windows.plan_windows(channels, videos, as_of, by_month=False)
    )
    fact = facts.build_backfill_rows(raw, as_of, videos=videos)
    return [fact, calendar, channels, videos, catalogue.content_length_dim(raw.spark)]


def star_view(
    fact: DataFrame,
    calendar: DataFrame,
    channels: DataFrame,
    videos: DataFrame,
    content_lengths: DataFrame,
) -> DataFrame:
    """Join the video fact to its four dimensions.

    The calendar (one row per day) and content lengths (three rows) are always broadcast. The channel and
    video dimensions grow with the data, so Spark chooses their join strategy by size.
    """
    joined = lookup(
        fact,
        videos.select("video_id", "title", "publish_date", "language"),
        ["video_id"],
        "left",
    )
    joined = lookup(
        joined,
        channels.select("channel_id", "channel_name", "country"),
        ["channel_id"],
        "left",
    )
    joined = joined.join(
        F.broadcast(calendar.select("date_id", *_CALENDAR_COLUMNS)), "date_id", "left"
    )
    return joined.join(
        F.broadcast(content_lengths), "content_length_category", "left"
    ).select(
        "video_id",
        "date_id",
        *_CALENDAR_COLUMNS,
        "channel_id",
        "channel_name",
        "country",
        "title",
        "publish_date",
        "language",
        "content_length_category",
        F.col("definition").alias("length_definition"),
        "is_live",
        "views",
        "watch_time_hours",
        "impressions",
        "engagements_total",
        "retention_rate",
        "subscribers_gained",
    )


def compute_kpi_rollup(video_days: DataFrame) -> DataFrame:
    """Roll up KPIs per channel by month, quarter, year and all time, plus a grand total.

    At each level, a video is counted as active only in its first month with views in that period. This makes
    the exact distinct counts additive, so no level has to deduplicate video IDs.
    """
    additive_measures = [
        "views",
        "impressions",
        "engagements_total",
        "subscribers_gained",
    ]
    sum_exprs = sum_aggregates(*additive_measures)
    weighted_retention, retention_views = weighted_sums("retention_rate", "views", 4)
    video_months = video_days.groupBy(
        "video_id", "channel_id", month_start("date").alias("first_day")
    ).agg(
        *sum_exprs,
        sum_watch_hours(),
        weighted_retention.alias("retained"),
        retention_views.alias("retention_views"),
        F.bool_or(F.col("views") > 0).alias("active"),
    )
    prior_months_window = (
        Window.partitionBy("video_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    video_months = video_months.withColumns(
        {
            "last_active": F.max(F.when(F.col("active"), F.col("first_day"))).over(
                prior_months_window
            ),
            "year": F.year("first_day"),
            "quarter": F.quarter("first_day"),
            "month": F.month("first_day"),
        }
    )

    def count_active_videos(period: str | None) -> Column:
        already_counted = (
            F.col("last_active") >= F.trunc("first_day", period)
            if period
            else F.lit(True)
        )
        return F.count_if(
            F.col("active") & (F.isnull("last_active") | ~already_counted)
        )

    period_by_level = {
        "month": "month",
        "quarter": "quarter",
        "year": "year",
        "channel": None,
        "total": None,
    }
    hierarchy = ["channel_id", "year", "quarter", "month"]
    level_index = F.bit_count(F.grouping_id())
    totals = video_months.rollup(*hierarchy).agg(
        F.lit(list(period_by_level))[level_index].alias("level"),
        F.array(*map(count_active_videos, period_by_level.values()))[level_index].alias(
            "active_videos"
        ),
        *sum_exprs,
        F.sum("watch_time_hours").cast("decimal(22,2)").alias("watch_time_hours"),
        F.try_divide(F.sum("engagements_total"), F.sum("views")).alias(
            "engagement_rate"
        ),
        (F.sum("retained").cast("double") / F.sum("retention_views")).alias(
            "retention_rate"
        ),
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def _month_and_length_columns() -> list[Column]:
    return [
        month_start(date_from_key("date_id")).alias("month_start_date"),
        F.coalesce("content_length_category", F.lit("unknown")).alias(
            "content_length_category"
        ),
    ]


def compute_length_performance(fact: DataFrame) -> DataFrame:
    """Aggregate by channel, month, content length and live flag, with each group's share of the channel's monthly views."""
    totals = fact.groupBy("channel_id", *_month_and_length_columns(), "is_live").agg(
        F.count_distinct("video_id").alias("videos"),
        F.sum("views").alias("views"),
        F.sum("engagements_total").alias("engagements_total"),
        sum_watch_hours(),
        weighted_mean("retention_rate", "views", 4).alias("retention_rate"),
    )
    monthly_views = F.sum("views").over(
        Window.partitionBy("channel_id", "month_start_date")
    )
    *leading_columns, retention_column = totals.columns
    return totals.select(
        *leading_columns,
        F.try_divide("views", monthly_views).alias("view_share"),
        retention_column,
    )


def compute_view_percentiles(fact: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p99 of daily views per month and content length, using one quantile summary."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx(
        "views", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return fact.groupBy(*_month_and_length_columns()).agg(
        F.count("*").alias("video_days"),
        *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
    )


def active_video_sketches(video_days: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of viewed videos per channel and month."""
    grouped = video_days.filter(F.col("views") > 0).groupBy(
        "channel_id", month_start("date").alias("month_start_date")
    )
    return grouped.agg(
        F.count("*").alias("video_days"),
        F.hll_sketch_agg("video_id", SKETCH_BITS).alias("sketch"),
    )


def active_videos(sketches: DataFrame) -> DataFrame:
    """Estimate active videos per channel-month, channel, month and overall. Filter ``sketches`` to narrow the scope."""
    group_keys = ["channel_id", "month_start_date"]
    estimates = sketches.cube(*group_keys).agg(
        F.lit(["channel_month", "channel", "month", "total"])[
            F.grouping_id().cast("int")
        ].alias("level"),
        F.sum("video_days").alias("video_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_videos"),
    )
    return estimates.select("level", *group_keys, "video_days", "active_videos")
