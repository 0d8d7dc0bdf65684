"""Shared forecasting utilities: ridge regression on the residuals of a simple estimate, and error reporting."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Ridge penalty weight, in rows. It regularizes small samples and has little effect on large ones.
_PENALTY_ROWS = 10


def fit_residual_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    residual: Column,
    model_folder: str,
) -> PipelineModel:
    """Fit and save a model that predicts ``residual`` in a ``correction`` column.

    The normal equation solver needs one pass, and its aggregation state depends in size only on the feature count.
    If the training set is empty or the residual has zero variance, the correction is 0.
    """
    train_df = train_df.select(*feature_cols, residual.alias("residual"))
    row_count, label_stddev = train_df.agg(
        F.count("*"), F.stddev_pop("residual")
    ).first()
    if label_stddev:
        # Spark divides the penalty by the label's standard deviation.
        penalty = label_stddev * _PENALTY_ROWS / row_count
        regression = LinearRegression(
            labelCol="residual",
            predictionCol="correction",
            solver="normal",
            regParam=penalty,
        )
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            regression,
        ]
    else:
        stages = [SQLTransformer(statement="SELECT *, 0D AS correction FROM __THIS__")]
    model = Pipeline(stages=stages).fit(train_df)
    model.save(f"{model_folder}/model")
    return model


def load_model(model_folder: str) -> PipelineModel:
    return PipelineModel.load(f"{model_folder}/model")


def one_hot_encode(
    prefix: str, value: Column, categories: Sequence
) -> dict[str, Column]:
    """Return a 0/1 indicator column per category. Unknown values and nulls encode as all zeros."""
    return {
        f"{prefix}_{category}": value.eqNullSafe(category).cast("int")
        for category in categories
    }


def from_log_scale(value: Column) -> Column:
    """Invert ``log1p``, clamping to a finite, non-negative result and rounding off summation-order noise."""
    return F.round(F.expm1(F.least(F.greatest(value, F.lit(0.0)), F.lit(40.0))), 6)


def log_errors(actual_col: str, **prediction_cols: str) -> dict[str, Column]:
    """Return each prediction's absolute error on the ``ln(1 + x)`` scale."""
    return {
        name: F.abs(F.log1p(column) - F.log1p(actual_col))
        for name, column in prediction_cols.items()
    }


def report_errors(
    predictions: DataFrame, errors: Mapping[str, Column], model_folder: str
) -> None:
    """Log the mean of each error on the holdout set and save it as JSON alongside the model."""
    mean_errors = predictions.agg(
        F.count("*").alias("rows"),
        *[F.avg(error).alias(name) for name, error in errors.items()],
    )
    path = f"{model_folder}/errors"
    mean_errors.write.json(path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "held-out errors of %s: %s",
            model_folder,
            predictions.sparkSession.read.text(path).first().value,
        )
