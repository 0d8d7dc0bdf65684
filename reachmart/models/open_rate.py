"""Predict a campaign's open rate before it is sent.

The baseline estimate is the audience's mean rate, shrunk toward the account mean, which is in turn shrunk toward
the global mean. A new audience or account therefore falls back to its parent level. A regression on the residuals
then adjusts for the campaign's type, subject and send time.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import tau

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.dates import to_utc_wall_clock
from reachmart.functions.numbers import or_zero
from reachmart.models.regression import fit_residual_model, one_hot_encode, load_model
from reachmart.operators.joins import lookup
from reachmart.scratch import materialize

# Campaign types to one-hot encode; the regular type is the reference category.
CAMPAIGN_TYPES = ("plaintext", "absplit", "rss", "variate")

# Weight of the parent-level mean, as a pseudo-count of campaigns.
SHRINKAGE = 2

_HISTORY_SCHEMA = "user_id bigint, audience_id bigint, whole_account boolean, total decimal(19,6), campaigns bigint"


def _build_features() -> dict[str, Column]:
    subject = F.coalesce("subject_line", F.lit(""))
    send_time = to_utc_wall_clock("send_time")
    hour_angle = F.hour(send_time) * (tau / 24)
    return {
        **one_hot_encode("type", F.col("campaign_type"), CAMPAIGN_TYPES),
        "subject_length": F.log1p(F.length(subject)),
        "subject_missing": (subject == "").cast("int"),
        "subject_asks": subject.contains("?").cast("int"),
        "subject_has_digit": subject.rlike("[0-9]").cast("int"),
        "subject_has_symbol": subject.rlike(r"\p{So}").cast("int"),
        "weekend": (F.weekday(send_time) >= 5).cast("int"),
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
    }


def _with_baseline_estimate(
    campaigns: DataFrame, history: DataFrame, global_mean: Column, in_history: bool
) -> DataFrame:
    """Add the baseline estimate and features. With ``in_history``, use leave-one-out means to avoid target leakage."""
    excluded_rate, excluded_count = (
        (F.col("open_rate"), 1) if in_history else (F.lit(0), 0)
    )
    estimate = global_mean
    for join_keys, is_account_level in (
        (["user_id"], True),
        (["user_id", "audience_id"], False),
    ):
        group_stats = history.filter(F.col("whole_account") == is_account_level).select(
            *join_keys, "total", "campaigns"
        )
        rate_sum = (or_zero("total") - excluded_rate).cast("double")
        campaign_count = or_zero("campaigns") - excluded_count
        smoothed_rate = (rate_sum + estimate * SHRINKAGE) / (campaign_count + SHRINKAGE)
        campaigns = (
            lookup(campaigns, group_stats, join_keys, "left")
            .withColumn("estimate", smoothed_rate)
            .drop("total", "campaigns")
        )
        estimate = F.col("estimate")
    return campaigns.withColumns(_build_features())


def _read_history(spark: SparkSession, model_folder: str) -> tuple[DataFrame, Column]:
    history = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{model_folder}/history")
    global_mean = (
        history.filter("whole_account")
        .agg(F.sum("total").cast("double") / F.sum("campaigns"))
        .first()[0]
    )
    return history, F.lit(global_mean).cast("double")


@dataclass(frozen=True)
class OpenRateModel:
    """Historical rates per account and audience, the global mean (null without history), and the residual model."""

    history: DataFrame
    overall: Column
    regression: PipelineModel

    @classmethod
    def fit(cls, campaigns: DataFrame, model_folder: str) -> OpenRateModel:
        group_stats = campaigns.groupingSets(
            [["user_id", "audience_id"], ["user_id"]], "user_id", "audience_id"
        ).agg(
            (F.grouping("audience_id") == 1).alias("whole_account"),
            F.sum("open_rate").cast("decimal(19,6)").alias("total"),
            F.count("*").alias("campaigns"),
        )
        group_stats.write.parquet(f"{model_folder}/history")
        history, global_mean = _read_history(campaigns.sparkSession, model_folder)
        train_df = materialize(
            _with_baseline_estimate(campaigns, history, global_mean, in_history=True),
            "examples",
        )
        residual = F.col("open_rate") - F.col("estimate")
        return cls(
            history,
            global_mean,
            fit_residual_model(
                train_df, ["estimate", *_build_features()], residual, model_folder
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_folder: str) -> OpenRateModel:
        return cls(*_read_history(spark, model_folder), load_model(model_folder))

    def predict(self, campaigns: DataFrame) -> DataFrame:
        """Add the global mean and predicted open rate, using only account, audience, type, subject and send time."""
        features_df = _with_baseline_estimate(
            campaigns, self.history, self.overall, in_history=False
        )
        scored = self.regression.transform(features_df)
        rate = F.col("estimate") + F.col("correction")
        return scored.select(
            *campaigns.columns,
            self.overall.alias("baseline_open_rate"),
            F.when(rate < 0, 0.0)
            .when(rate > 1, 1.0)
            .otherwise(rate)
            .alias("predicted_open_rate"),
        )
