"""Materialize intermediate tables in a scratch folder shared by all executors.

A result that is reused by several branches or loop iterations is written there once. Unlike cached
blocks, it survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reachmart.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN = uuid.uuid4().hex
_made: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reachmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch folder."""
    run_folder = f"{get_shared_folder(spark)}/reachmart-{_RUN}"
    _made.add(run_folder)
    return f"{run_folder}/{label}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folders. DataFrames backed by them can no longer be read."""
    while _made:
        folders.remove(spark, _made.pop())


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch folder and read them back, truncating their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
