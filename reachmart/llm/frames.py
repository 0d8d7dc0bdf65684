"""Shared helpers for the corpus operators: size-bounded Arrow batches, row keys and intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any, Iterator, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reachmart.scratch import materialize

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
TRANSFER_BYTES = 4 << 20
SCAN_ROWS = 128

_BUFFER_LIMIT_CONFS = {
    # Sending a batch to Python creates several copies of it in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": TRANSFER_BYTES,
    # A scan buffers a batch's texts in one array that doubles as it fills; the default 4,096 rows suit short values.
    "spark.sql.parquet.columnarReaderBatchSize": SCAN_ROWS,
    # Vectored I/O reads a whole column chunk through a native buffer, which each reader thread then retains.
    "parquet.hadoop.vectored.io.enabled": False,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(column: str) -> Column:
    """Cast a column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Return a non-null 128-bit hash key that identifies a row by its id and text."""
    return F.unhex(
        F.md5(
            F.concat(
                to_utf8_bytes(id_column), F.lit(b"\xff"), to_utf8_bytes(text_column)
            )
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def explode_structs(
    df: DataFrame, structs: Column, field_names: Iterable[str]
) -> DataFrame:
    """Explode the array ``structs`` and flatten its fields, replacing any existing columns in ``field_names``."""
    struct_col = unique_column_name(df, "_record")
    return (
        df.withColumn(struct_col, F.explode(structs))
        .drop(*field_names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[list[Any]], Iterable[tuple]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any with the same name. Only ``input_col`` is sent to Python.

    ``compute`` receives about ``slice_bytes`` of values at a time and returns one tuple per value. The result passes
    through ``explode`` so that a downstream filter can't make Spark evaluate the UDF twice.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in _split_by_size(values, slice_bytes):
                yield pa.array(list(compute(chunk.to_pylist())), arrow_type)
        _release_buffers()

    _prepare_workers(df.sparkSession)
    return explode_structs(
        df,
        F.array(F.arrow_udf(compute_batches, output_schema)(input_col)),
        output_schema.names,
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def transform_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_buffers()

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(transform_partition, schema)


def _prepare_workers(spark: SparkSession) -> None:
    add_package_to_worker_path(spark)
    limit_buffers(spark)


def limit_buffers(spark: SparkSession) -> None:
    """Limit Parquet read and Arrow transfer buffers, without overriding settings the session already has.

    Spark reads these settings when a job runs, so they are not restored afterwards.
    """
    for name, value in _BUFFER_LIMIT_CONFS.items():
        if all(
            spark.conf.get(prefix + name, None) is None
            for prefix in ("", "spark.hadoop.")
        ):
            spark.conf.set(name, value)


def _release_buffers() -> None:
    """Release unused Arrow pool memory, which reused Python workers would otherwise hold through later jobs."""
    pa.default_memory_pool().release_unused()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location to the workers' PYTHONPATH. Use ``--py-files`` if they can't access that path."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def iter_records(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one size-bounded chunk at a time."""
    for batch in batches:
        for chunk in _split_by_size(batch, SLICE_BYTES):
            yield from zip(
                *[column.to_pylist() for column in chunk.columns], strict=True
            )


def _split_by_size(
    batch: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve ``batch`` until each chunk fits in ``max_bytes`` or is a single row."""
    if batch.nbytes <= max_bytes or len(batch) <= 1:
        yield batch
    else:
        yield from _split_by_size(batch.slice(0, len(batch) // 2), max_bytes)
        yield from _split_by_size(batch.slice(len(batch) // 2), max_bytes)


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Stream each partition through ``transform``, which consumes and produces rows as tuples."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def estimate_row_size(row: tuple) -> int:
        return SLICE_BYTES // batch_rows + sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )

    def transform_partition(batches: Batches) -> Batches:
        for results in batch_by_weight(
            transform(iter_records(batches)), estimate_row_size, SLICE_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return map_batches(df, transform_partition, schema)


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], threshold: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing each batch as soon as its total weight reaches ``threshold``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= threshold:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
