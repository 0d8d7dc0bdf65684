"""Cluster videos into segments by reach, engagement, watch time and duration."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.numbers import sum_aggregates
from reachmart.plans.video.daily import sum_watch_hours

log = logging.getLogger(__name__)

SEGMENTS = 5
MAX_ITERATIONS = 300
MEASURES = ("views", "engagements_total", "watch_time_hours", "duration_seconds")


def examples(daily_df: DataFrame) -> DataFrame:
    """Aggregate totals for each video with views and a non-null ``duration_seconds``.

    The features are log-transformed because the measures are long-tailed.
    """
    videos = daily_df.filter(F.isnotnull("duration_seconds")).groupBy(
        "video_id", "channel_id", "duration_seconds"
    )
    videos = videos.agg(
        *sum_aggregates("views", "engagements_total"), sum_watch_hours()
    )
    log_features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES
    }
    return videos.filter(F.col("views") > 0).withColumns(log_features)


def fit(
    videos: DataFrame,
    model_folder: str,
    num_segments: int = SEGMENTS,
    limit: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit and save the scaler and k-means pipeline. If ``videos`` is empty, the model always predicts segment 0.

    The iteration count and whether k-means converged before ``limit`` are saved as JSON alongside the model.
    """
    if is_empty := videos.isEmpty():
        stages = [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
    else:
        stages = [
            VectorAssembler(
                inputCols=[f"log_{name}" for name in MEASURES], outputCol="unscaled"
            ),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            KMeans(
                k=num_segments, predictionCol="segment", seed=1, tol=0.02, maxIter=limit
            ),
        ]
    model = Pipeline(stages=stages).fit(videos)
    model.save(f"{model_folder}/model")
    iterations = 0 if is_empty else model.stages[-1].summary.numIter
    if iterations >= limit:
        log.warning(
            "the segments in %s had not come to rest after %d iterations",
            model_folder,
            limit,
        )
    convergence_cols = [
        F.lit(iterations).alias("iterations"),
        F.lit(iterations < limit).alias("converged"),
    ]
    videos.sparkSession.range(1, numPartitions=1).select(*convergence_cols).write.json(
        f"{model_folder}/convergence"
    )
    return model


def assign(model: PipelineModel, videos: DataFrame) -> DataFrame:
    return model.transform(videos).select(
        "video_id", "channel_id", "views", "duration_seconds", "segment"
    )
