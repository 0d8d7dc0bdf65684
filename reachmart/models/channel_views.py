"""Forecast each channel's daily views.

A single model covers all channels. It predicts ``ln(1 + views)`` relative to the channel's own recent level,
so trend persistence and day-of-week effects are shared across channels of all sizes. It is trained on every
14-day window since each channel's first day, with features computed as of the start of that window.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.numbers import or_zero, sum_columns
from reachmart.models.regression import (
    fit_residual_model,
    from_log_scale,
    one_hot_encode,
)

HORIZON_DAYS = 14
HISTORY_DAYS = 56

_WEEKDAYS = range(1, 7)
_NUMERIC_FEATURES = (
    "trend_3",
    "trend_7",
    "trend_14",
    "trend_56",
    "burstiness",
    "level",
    "weekday_habit",
    "fading_trend",
    "ahead",
)
FEATURES = (*_NUMERIC_FEATURES, *(f"weekday_{day}" for day in _WEEKDAYS))


def examples(channel_days: DataFrame, start: date) -> DataFrame:
    """Build features and actual views for the 14-day window from ``start`` (``fortnights_back`` 0) and earlier ones.

    Missing days and negative counts are treated as 0. Each day is assigned only to its own window and the four whose
    lookback includes it, so each row's series has a fixed length regardless of how long the history is.
    """
    offset = F.datediff("date", F.lit(start))
    origin = F.col("fortnights_back") * -HORIZON_DAYS
    window_index = -F.floor(offset / HORIZON_DAYS).cast("int")
    target_windows = F.sequence(
        F.greatest(window_index - HISTORY_DAYS // HORIZON_DAYS, F.lit(0)), window_index
    )
    days = channel_days.filter(offset < HORIZON_DAYS).withColumn(
        "fortnights_back", F.explode(target_windows)
    )
    views_by_window = days.groupBy("channel_id", "fortnights_back").agg(
        F.min(offset).alias("first_offset"),
        F.map_from_entries(
            F.collect_list(F.struct(offset, F.greatest("channel_views", F.lit(0))))
        ).alias("by_offset"),
    )
    # Fill gaps: each window with data also generates the empty ones up to the next. Its map has none of their days.
    channel_window = Window.partitionBy("channel_id").orderBy(F.desc("fortnights_back"))
    spans = views_by_window.withColumns(
        {
            "first_offset": F.min("first_offset").over(channel_window),
            "stands_for": F.sequence(
                "fortnights_back",
                F.lead("fortnights_back", 1, -1).over(channel_window) + 1,
            ),
        }
    )
    offsets = F.sequence(origin - HISTORY_DAYS, origin + (HORIZON_DAYS - 1))
    origins = (
        spans.withColumn("fortnights_back", F.explode("stands_for"))
        .filter(F.col("first_offset") < origin)
        .withColumn(
            "series",
            F.transform(
                offsets, lambda day: or_zero(F.try_element_at("by_offset", day))
            ),
        )
        .withColumn("logs", F.transform("series", lambda count: F.log1p(count)))
    )

    def trailing_mean(series: str, days: int) -> Column:
        return (
            F.aggregate(
                F.slice(series, HISTORY_DAYS - days + 1, days),
                F.lit(0.0),
                lambda acc, x: acc + x,
            )
            / days
        )

    level, days_ahead = F.col("level"), F.col("ahead")
    origins = origins.withColumns(
        {
            "level": trailing_mean("logs", 28),
            "baseline_views": trailing_mean("series", 28),
        }
    )
    origins = origins.withColumns(
        {
            f"trend_{days}": trailing_mean("logs", days) - level
            for days in (3, 7, 14, 56)
        }
    )
    target_date = F.date_add(F.lit(start), origin + days_ahead)
    week_offsets = range(0, HISTORY_DAYS, 7)
    weekday_mean = sum_columns(
        *[F.get("logs", days_ahead % 7 + week) for week in week_offsets]
    ) / len(week_offsets)
    examples_df = origins.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    ).withColumns(
        {
            "date": target_date,
            "actual_views": F.get("series", days_ahead + HISTORY_DAYS),
            "burstiness": F.log1p("baseline_views") - level,
            "weekday_habit": weekday_mean - level - F.col("trend_56"),
            "fading_trend": F.col("trend_7") * days_ahead,
            **one_hot_encode("weekday", F.weekday(target_date), _WEEKDAYS),
        }
    )
    return examples_df.select(
        "channel_id",
        "date",
        "fortnights_back",
        "actual_views",
        "baseline_views",
        *FEATURES,
    )


def fit(examples_df: DataFrame, model_folder: str) -> PipelineModel:
    """Train on the ``examples`` whose window ends before the forecast start date."""
    train_df = examples_df.filter(F.col("fortnights_back") > 0)
    return fit_residual_model(
        train_df, FEATURES, F.log1p("actual_views") - F.col("level"), model_folder
    )


def forecast(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    scored = model.transform(examples_df.filter(F.col("fortnights_back") == 0))
    predicted = from_log_scale(F.col("level") + F.col("correction"))
    return scored.select(
        "channel_id",
        "date",
        "actual_views",
        "baseline_views",
        predicted.alias("predicted_views"),
    )
