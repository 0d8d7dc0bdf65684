"""Split each channel's history into monthly backfill windows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.dates import month_start, month_range
from reachmart.functions.numbers import or_zero
from reachmart.operators.joins import lookup
from reachmart.plans.calendar import build_calendar
from reachmart.sources.raw import RawTables, succeeded

# Lookback period for a channel that has no video with a publish date.
FALLBACK_HISTORY = timedelta(days=365)

WINDOW_KEY = ("channel_id", "window_start", "window_end")


def plan_windows(
    channels: DataFrame, videos: DataFrame, as_of: date, by_month: bool = True
) -> DataFrame:
    """Build monthly windows from each channel's first video through ``as_of``, or one window if not ``by_month``.

    ``eligible_videos`` counts the videos published by a window's end. It is a running total of monthly
    counts, which avoids joining individual videos to windows.
    """
    as_of_date = F.lit(as_of)
    monthly_uploads = videos.filter(F.isnotnull("publish_date")).groupBy(
        "channel_id", month_start("publish_date")
    )
    monthly_uploads = monthly_uploads.agg(
        F.min("publish_date").alias("first_day"),
        F.count_if(F.col("publish_date") <= as_of_date).alias("videos"),
    )
    channel_months = channels.select("channel_id").join(
        monthly_uploads, "channel_id", "left"
    )
    channel_months = channel_months.withColumn(
        "first_day", F.coalesce("first_day", F.lit(as_of - FALLBACK_HISTORY))
    )
    channel_months = channel_months.filter(F.col("first_day") <= as_of_date)
    if by_month:
        window_spec = Window.partitionBy("channel_id").orderBy("first_day")
        month_before_next = F.add_months(F.lead("first_day").over(window_spec), -1)
        month_spans = channel_months.select(
            "channel_id",
            F.min("first_day").over(window_spec).alias("range_start"),
            F.sum("videos").over(window_spec).alias("videos"),
            month_range("first_day", F.coalesce(month_before_next, as_of_date)).alias(
                "run"
            ),
        )
        windows = month_spans.withColumn("month", F.explode("run")).withColumns(
            {
                "window_start": F.greatest("month", "range_start"),
                "window_end": F.least(F.last_day("month"), as_of_date),
            }
        )
    else:
        windows = channel_months.groupBy("channel_id").agg(
            F.min("first_day").alias("window_start"),
            as_of_date.alias("window_end"),
            F.sum("videos").alias("videos"),
        )
    window_key = F.concat_ws(
        "_to_", F.col("window_start").cast("string"), F.col("window_end").cast("string")
    )
    return windows.select(
        *WINDOW_KEY,
        window_key.alias("window_key"),
        or_zero("videos").alias("eligible_videos"),
    )


def build_covering_calendar(windows: DataFrame) -> DataFrame:
    return build_calendar(
        windows.agg(
            F.min("window_start").alias("first_day"),
            F.max("window_end").alias("last_day"),
        )
    )


def _explode_by_month(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per ``month`` it overlaps, which turns a range join into an equi-join."""
    return windows.select(
        *WINDOW_KEY, F.explode(month_range("window_start", "window_end")).alias("month")
    )


def filter_to_windows(daily_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the rows whose ``date`` falls in one of their channel's windows, adding its ``window_end``."""
    joined = lookup(
        daily_rows.withColumn("month", month_start("date")),
        _explode_by_month(windows),
        ["channel_id", "month"],
    )
    in_window = F.col("date").between(F.col("window_start"), F.col("window_end"))
    return joined.filter(in_window).drop("month", "window_start")


def _explode_request_months(requests: DataFrame, as_of: date) -> DataFrame:
    return requests.withColumn(
        "month", F.explode(month_range("start_date", F.least("end_date", F.lit(as_of))))
    )


def with_landed_flag(raw: RawTables, windows: DataFrame, as_of: date) -> DataFrame:
    """Add ``landed``: whether a successful report overlaps the window. If false, missing rows don't imply zero views."""
    requests = (
        raw.successes("report_pages")
        .select("channel_id", "start_date", "end_date")
        .distinct()
    )
    joined = lookup(
        _explode_request_months(requests, as_of),
        _explode_by_month(windows),
        ["channel_id", "month"],
    )
    overlaps_window = (F.col("start_date") <= F.col("window_end")) & (
        F.col("end_date") >= F.col("window_start")
    )
    landed_windows = (
        joined.filter(overlaps_window)
        .select(*WINDOW_KEY)
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    return windows.join(landed_windows, list(WINDOW_KEY), "left").fillna(
        False, ["landed"]
    )


def find_unfetched_pairs(
    raw: RawTables, videos: DataFrame, windows: DataFrame, as_of: date
) -> DataFrame:
    """Find eligible (video, monthly window) pairs not covered by a successful core report, with failed attempt counts."""
    video_months = videos.select(
        "*", F.explode(month_range("publish_date", F.lit(as_of))).alias("month")
    )
    video_windows = lookup(
        video_months, _explode_by_month(windows), ["channel_id", "month"]
    )
    video_windows = video_windows.filter(F.col("publish_date") <= F.col("window_end"))

    request_keys = ["video_id", "channel_id", "start_date", "end_date"]
    core_pages = raw.read("report_pages").filter(
        (F.col("family") == "core") & F.isnotnull("video_id")
    )
    requests = core_pages.groupBy(*request_keys).agg(
        F.bool_or(succeeded()).alias("landed"),
        F.count_distinct(F.when(~succeeded(), F.col("response_id"))).alias("failures"),
    )
    covers_window = (F.col("start_date") <= F.col("window_start")) & (
        F.col("end_date") >= F.col("window_end")
    )
    attempts = video_windows.join(
        _explode_request_months(requests, as_of),
        ["video_id", "channel_id", "month"],
        "left",
    )
    fetch_status = attempts.groupBy("video_id", "month", *WINDOW_KEY).agg(
        F.count_if(covers_window & F.col("landed")).alias("landed"),
        or_zero(F.sum(F.when(covers_window, F.col("failures")))).alias("failed_tries"),
    )
    return fetch_status.filter("landed = 0").select(
        "channel_id", "video_id", "window_start", "window_end", "failed_tries"
    )
