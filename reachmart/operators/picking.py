"""Top-N selection and deduplication per group, such as the latest extract, earliest report or five newest rows.

Spark applies a small ``row_number`` limit both before and after the shuffle, so each map task emits
at most that many rows per group, regardless of how many duplicates or versions the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.operators.numbering import add_group_row_numbers

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    if n > max(1, int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF))):
        ranked = add_group_row_numbers(df, group_cols, order_by, rank_col)
        return ranked.filter(F.col(rank_col) <= n).withColumn(
            rank_col, F.col(rank_col).cast("int")
        )
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[Column | str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols`` values."""
    return top_n_per_group(
        df, key_cols, [F.desc(column) for column in version_cols], 1, "_place"
    ).drop("_place")


def earliest(
    df: DataFrame, key_cols: Sequence[Column | str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``version_cols`` values."""
    return top_n_per_group(df, key_cols, version_cols, 1, "_place").drop("_place")
