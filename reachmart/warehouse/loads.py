"""Versioned storage layout for warehouse tables.

Nothing is overwritten in place. Each write goes to new folders ``load=<n>/period_id=<yyyyMMdd>`` and is committed
by a ``_SUCCESS`` marker; a partition is read from the latest committed load that contains it. An interrupted write
therefore has no visible effect, and doesn't affect readers of the previous version.

Each partition is a period: a day, or a whole month if the day is 00. Period 0 holds rows without a date.
"""

from __future__ import annotations

from collections.abc import Collection
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from reachmart.sources import folders

PERIOD_COLUMN = "period_id"

COMPRESSION = "zstd"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def load_number(period_folder: str) -> int:
    return _parse_partition_value(dirname(period_folder))


def whole_month(day: int) -> int:
    return day - day % 100


def get_current_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """Map each period of the table at ``location`` to its latest committed partition folder."""
    paths = folders.glob_paths(spark, location, "load=*/*")
    if any(basename(path).startswith("month_id=") for path in paths):
        raise ValueError(
            f"{location} has the layout of version 0.1; build the warehouse anew in another folder"
        )
    committed = {dirname(path) for path in paths if path.endswith("/_SUCCESS")}
    partitions = [
        path
        for path in paths
        if dirname(path) in committed and basename(path).startswith(f"{PERIOD_COLUMN}=")
    ]
    return {
        _parse_partition_value(path): path
        for path in sorted(partitions, key=load_number)
    }


def _next_load_path(spark: SparkSession, location: str) -> str:
    return f"{location}/load={max(map(_parse_partition_value, folders.glob_paths(spark, location, 'load=*')), default=0) + 1}"


def write_load(df: DataFrame, location: str, overwrite_periods: Collection[int]) -> str:
    """Write the next load, partitioned by ``PERIOD_COLUMN``. Any ``overwrite_periods`` without rows are emptied."""
    load_path = _next_load_path(df.sparkSession, location)
    for period in overwrite_periods:
        folders.mkdirs(df.sparkSession, f"{load_path}/{PERIOD_COLUMN}={period}")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(
        load_path, mode="append", partitionBy=PERIOD_COLUMN, compression=COMPRESSION
    )
    return load_path


def write_undated_load(df: DataFrame, location: str) -> str:
    """Write ``df`` as period 0 of the next load. An empty DataFrame still produces a file with the schema."""
    load_path = _next_load_path(df.sparkSession, location)
    df.write.parquet(f"{load_path}/{PERIOD_COLUMN}=0", compression=COMPRESSION)
    folders.touch(df.sparkSession, f"{load_path}/_SUCCESS")
    return load_path


def find_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the load and partition folders superseded by later loads. In-progress writes are never included."""
    active_partitions = set(get_current_folders(spark, location).values())
    active_loads = set(map(dirname, active_partitions))
    latest_load = max(map(_parse_partition_value, active_loads), default=0)
    older_loads = [
        path
        for path in folders.glob_paths(spark, location, "load=*")
        if _parse_partition_value(path) < latest_load
    ]
    partitions = [
        path
        for path in folders.glob_paths(spark, location, f"load=*/{PERIOD_COLUMN}=*")
        if dirname(path) in active_loads
    ]
    return sorted({*older_loads, *partitions} - active_loads - active_partitions)
