"""Forecast a video's views in weeks two to four from its first-week view count and trend."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.models.regression import (
    fit_residual_model,
    from_log_scale,
    one_hot_encode,
)
from reachmart.plans.video.catalogue import content_length
from reachmart.plans.video.trends import get_days_since_publish, sum_before_age

FIRST_WEEK, FOUR_WEEKS = 7, 28

FEATURES = (
    "week",
    "first_two_days",
    "last_four_days",
    "last_two_days",
    "active_days",
    "length_short",
    "length_long",
)


def examples(daily_df: DataFrame) -> DataFrame:
    """Build one feature row per video with views in its first week.

    ``daily_df`` must include ``publish_date`` and ``duration_seconds``.
    """
    views_7d = sum_before_age("views", FIRST_WEEK)
    videos = (
        get_days_since_publish(daily_df)
        .filter(F.col("age") < FOUR_WEEKS)
        .groupBy("video_id", "publish_date", "duration_seconds")
    )
    videos = videos.agg(
        views_7d.alias("views_7d"),
        (F.sum("views") - views_7d).alias("later_views"),
        F.log1p(views_7d).alias("week"),
        F.log1p(sum_before_age("views", 2)).alias("first_two_days"),
        F.log1p(views_7d - sum_before_age("views", 3)).alias("last_four_days"),
        F.log1p(views_7d - sum_before_age("views", 5)).alias("last_two_days"),
        F.count_if(F.col("age") < FIRST_WEEK).alias("active_days"),
    )
    length_features = one_hot_encode(
        "length", content_length(F.col("duration_seconds")), ("short", "long")
    )
    return videos.filter(F.col("views_7d") > 0).withColumns(length_features)


def fit(videos: DataFrame, model_folder: str) -> PipelineModel:
    """Fit and save the model. ``videos`` must be rows from ``examples`` with four full weeks of history."""
    return fit_residual_model(
        videos, FEATURES, F.log1p("later_views") - F.col("last_four_days"), model_folder
    )


def forecast(model: PipelineModel, videos: DataFrame) -> DataFrame:
    predicted_views = from_log_scale(
        F.col("last_four_days") + F.col("correction")
    ).alias("predicted_later_views")
    return model.transform(videos).select(
        "video_id", "publish_date", "views_7d", "later_views", predicted_views
    )
