"""Generate row numbers and surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.operators.joins import lookup
from reachmart.scratch import materialize

# monotonically_increasing_id stores the per-partition row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33

ID_BUCKETS = 1 << 16


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as ``output_col``. ``order_by`` must not produce ties.

    Rows are range-partitioned, sorted and materialized with their index in the partition, which keeps the numbers
    stable across task retries. Only one count per partition is collected, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        output_col,
    )
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    local_row_number = F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1
    if len(sorted_df.inputFiles()) <= 1:
        return sorted_df.withColumn(output_col, local_row_number)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.expr(
        f"array({', '.join(f'{rows_before}L' for rows_before in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(output_col, offset + local_row_number)


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Like ``add_row_numbers``, but restart at 1 in each group. Large groups are distributed across tasks."""
    numbered = add_row_numbers(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    return (
        lookup(numbered, group_starts, group_cols)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )


def assign_ids(
    df: DataFrame, key_cols: Sequence[str], output_col: str, above: int = 0
) -> DataFrame:
    """Assign unique, non-consecutive IDs greater than ``above``. ``df`` must be unique on ``key_cols``.

    Rows are bucketed by key hash, and IDs within a bucket increment by the number of buckets.
    The same set of keys always gets the same IDs, regardless of partitioning or task retries.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    return df.withColumn(output_col, row_index * ID_BUCKETS + bucket + (above + 1))
