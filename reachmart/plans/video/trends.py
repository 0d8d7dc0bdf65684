"""Time series metrics for channels and videos.

Every window partition holds a single channel's or video's series, with at most one row per day or week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.dates import date_from_key
from reachmart.functions.numbers import or_zero
from reachmart.operators.leaderboard import TOP_N

SPIKE_LOOKBACK_DAYS = 28
SPIKE_FACTOR = 5
SPIKE_MIN_VIEWS = 20


def compute_rolling_trend(channel_days: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per channel, with rolling sums computed as differences of running totals."""
    channel_window = Window.partitionBy("channel_id").orderBy("date")
    cumulative_window = channel_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = channel_days.select(
        "channel_id",
        F.col("date").alias("reported_on"),
        F.coalesce(F.date_sub(F.lead("date").over(channel_window), 1), "date").alias(
            "silent_until"
        ),
        F.sum("channel_views").over(cumulative_window).alias("views_running"),
        F.sum("channel_subscribers_net_change")
        .over(cumulative_window)
        .alias("subscribers_running"),
    )
    filled_days = running_totals.withColumn(
        "date", F.explode(F.sequence("reported_on", "silent_until"))
    )

    def sum_views_between(start_lag: int, end_lag: int = 0) -> Column:
        return F.lag("views_running", end_lag, 0).over(channel_window) - F.lag(
            "views_running", start_lag, 0
        ).over(channel_window)

    current_28d = sum_views_between(28)
    previous_28d = sum_views_between(56, 28)
    return filled_days.select(
        "channel_id",
        "date",
        (F.col("date") == F.col("reported_on")).alias("reported"),
        sum_views_between(1).alias("views"),
        sum_views_between(7).alias("views_7d"),
        current_28d.alias("views_28d"),
        previous_28d.alias("views_previous_28d"),
        F.try_divide(current_28d - previous_28d, previous_28d).alias("growth_28d"),
        "subscribers_running",
    )


def get_days_since_publish(video_days: DataFrame) -> DataFrame:
    """Return the rows with views on or after ``publish_date``, adding the video's ``age`` in days."""
    days_with_age = video_days.withColumn("age", F.datediff("date", "publish_date"))
    return days_with_age.filter((F.col("age") >= 0) & (F.col("views") > 0))


def sum_before_age(measure: str, age: int) -> Column:
    return or_zero(F.sum(F.when(F.col("age") < age, F.col(measure))))


def compute_launch_curve(video_days: DataFrame) -> DataFrame:
    """Compute each video's views in its first 1, 7 and 28 days, and its age at peak and at half of total views."""
    video_window = Window.partitionBy("video_id")
    reached_half = F.sum("views").over(video_window.orderBy("age")) * 2 >= F.sum(
        "views"
    ).over(video_window)
    days_with_age = get_days_since_publish(video_days).withColumn(
        "past_half", reached_half
    )
    return days_with_age.groupBy("video_id", "channel_id", "publish_date").agg(
        *[sum_before_age("views", age).alias(f"views_{age}d") for age in (1, 7, 28)],
        F.sum("views").alias("total_views"),
        F.max_by("age", F.struct("views", -F.col("age"))).alias("peak_age"),
        F.min(F.when(F.col("past_half"), F.col("age"))).alias("half_age"),
    )


def detect_view_spikes(video_days: DataFrame) -> DataFrame:
    """Find days with at least ``SPIKE_FACTOR`` times a video's trailing average views, given four weeks of history."""
    video_window = Window.partitionBy("video_id").orderBy(F.unix_date("date"))
    history = video_days.select(
        "video_id",
        "channel_id",
        "date",
        "views",
        or_zero(
            F.sum("views").over(video_window.rangeBetween(-SPIKE_LOOKBACK_DAYS, -1))
        ).alias("previous_views"),
        F.datediff("date", F.min("date").over(video_window)).alias("days_known"),
    )
    views = F.col("views")
    previous_views = F.col("previous_views")
    spikes = history.filter(
        (F.col("days_known") >= SPIKE_LOOKBACK_DAYS)
        & (views >= SPIKE_MIN_VIEWS)
        & (views * SPIKE_LOOKBACK_DAYS >= previous_views * SPIKE_FACTOR)
    )
    return spikes.withColumn(
        "ratio",
        F.when(previous_views > 0, views * SPIKE_LOOKBACK_DAYS / previous_views),
    ).drop("days_known")


def find_leaderboard_streaks(ranks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Find consecutive weeks in the ``top_n`` using gaps and islands: week minus row number is constant per streak."""
    top_ranks = ranks.filter(F.col("rank_desc") <= top_n).withColumn(
        "week", date_from_key("week_start_date_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("video_id", "metric_name").orderBy("week")
    )
    streak_weeks = top_ranks.withColumn("streak", F.unix_date("week") - row_number * 7)
    streaks = streak_weeks.groupBy(
        "channel_id", "video_id", "metric_name", "streak"
    ).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").cast("int").alias("weeks"),
        F.min("rank_desc").alias("best_rank"),
        F.count_if(F.col("rank_desc") == 1).cast("int").alias("weeks_at_top"),
    )
    return streaks.drop("streak")
