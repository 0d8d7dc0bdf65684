"""Train each model on earlier data from the raw tables and evaluate it on later data.

The model and its error metrics are saved to ``model_folder``, which defaults to a new shared scratch directory.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.defaults import AS_OF, EMAIL_CUTOFF
from reachmart.models import channel_views, video_launch
from reachmart.models import video_segments as segments
from reachmart.models.open_rate import OpenRateModel
from reachmart.models.regression import log_errors, report_errors
from reachmart.plans.email.extract import extract
from reachmart.plans.email.facts import with_delivery_rates
from reachmart.plans.video import daily
from reachmart.scratch import materialize, new_scratch_path
from reachmart.sources.raw import RawTables


def channel_views_forecast(
    spark: SparkSession,
    folder: str,
    start: date = date(2025, 4, 1),
    model_folder: str | None = None,
) -> DataFrame:
    """Return predicted, actual and baseline (prior 28-day mean) views per channel for the 14 days from ``start``."""
    model_folder = model_folder or new_scratch_path(spark, "channel-views")
    examples = materialize(
        channel_views.examples(
            daily.reported_channel_days(RawTables(spark, folder)), start
        ),
        "examples",
    )
    predictions = channel_views.forecast(
        channel_views.fit(examples, model_folder), examples
    )
    errors = log_errors(
        "actual_views", model="predicted_views", baseline="baseline_views"
    )
    report_errors(predictions, errors, model_folder)
    return predictions


def campaign_open_rate_model(
    spark: SparkSession,
    folder: str,
    scored_from: datetime = datetime(2025, 3, 15, tzinfo=UTC),
    cutoff: datetime = EMAIL_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Return predicted, actual and baseline open rates for campaigns sent at or after ``scored_from``.

    The baseline is the mean open rate of the earlier campaigns.
    """
    model_folder = model_folder or new_scratch_path(spark, "open-rate")
    results = with_delivery_rates(
        extract(RawTables(spark, folder), cutoff, with_text=True).results
    )
    input_cols = [
        "campaign_id",
        "user_id",
        "audience_id",
        "campaign_type",
        "subject_line",
        "send_time",
    ]
    campaigns = materialize(
        results.select(*input_cols, "open_rate"), "campaigns"
    ).filter(F.col("open_rate").between(0, 1))
    model = OpenRateModel.fit(
        campaigns.filter(F.col("send_time") < scored_from), model_folder
    )
    actual = F.col("open_rate").cast("double").alias("actual_open_rate")
    predictions = model.predict(
        campaigns.filter(F.col("send_time") >= scored_from).select(*input_cols, actual)
    )
    errors = {
        "model": F.abs(F.col("predicted_open_rate") - F.col("actual_open_rate")),
        "baseline": F.abs(F.col("baseline_open_rate") - F.col("actual_open_rate")),
    }
    report_errors(predictions, errors, model_folder)
    return predictions.select(
        "campaign_id",
        "user_id",
        "actual_open_rate",
        "baseline_open_rate",
        "predicted_open_rate",
    )


def video_launch_forecast(
    spark: SparkSession,
    folder: str,
    reported_from: date = date(2024, 10, 1),
    scored_from: date = date(2025, 2, 1),
    as_of: date = AS_OF,
    model_folder: str | None = None,
) -> DataFrame:
    """Return predicted and actual views in weeks two to four for videos published on or after ``scored_from``.

    Only videos whose first four weeks fall between ``reported_from`` and ``as_of`` are included. The training
    set is limited to those whose first four weeks ended by ``scored_from``.
    """
    model_folder = model_folder or new_scratch_path(spark, "video-launch")
    four_weeks = timedelta(video_launch.FOUR_WEEKS)
    publish_date = F.col("publish_date")
    daily_df = daily.read_catalogued_days(
        RawTables(spark, folder), ["core"], "duration_seconds"
    )
    observed = daily_df.filter(publish_date.between(reported_from, as_of - four_weeks))
    videos = materialize(video_launch.examples(observed), "examples")
    model = video_launch.fit(
        videos.filter(publish_date <= scored_from - four_weeks), model_folder
    )
    predictions = video_launch.forecast(
        model, videos.filter(publish_date >= scored_from)
    )
    errors = log_errors(
        "later_views", model="predicted_later_views", baseline="views_7d"
    )
    report_errors(predictions, errors, model_folder)
    return predictions


def video_segments(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Assign each video with views to one of five segments."""
    daily_df = daily.read_catalogued_days(
        RawTables(spark, folder), ["core", "engagement"], "duration_seconds"
    )
    videos = materialize(segments.examples(daily_df), "examples")
    return segments.assign(
        segments.fit(videos, model_folder or new_scratch_path(spark, "video-segments")),
        videos,
    )
