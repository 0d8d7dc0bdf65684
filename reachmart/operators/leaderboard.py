"""Top-N and bottom-N entities per group and metric, used by every platform's ranking table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reachmart.functions.text import as_column
from reachmart.operators.joins import lookup
from reachmart.operators.picking import top_n_per_group
from reachmart.scratch import materialize

log = logging.getLogger(__name__)

TOP_N = 10
METRIC_VALUE_TYPE = DecimalType(18, 4)

# Groups with more entities than this are never sorted in a single task.
LARGE_GROUP_THRESHOLD = 50_000

_MAX_LOGGED_ROWS = 20


def leaderboard(
    df: DataFrame,
    group_cols: Sequence[str],
    entity_cols: Sequence[str],
    metrics: Mapping[str, Column | str],
    top_n: int = TOP_N,
    value_type: DecimalType = METRIC_VALUE_TYPE,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Rank each group's rows by each metric and keep the ``top_n`` highest and lowest ranks.

    Returns ``group_cols`` and ``entity_cols`` with ``metric_name``, ``metric_value``, ``rank_desc``
    and ``rank_asc``. Ranks are dense and all ties are kept. Values are compared as ``value_type``. Nulls and
    values that overflow the type are not ranked; overflows log a warning with a row count and sample rows.
    """
    metric_cols = {name: as_column(value) for name, value in metrics.items()}
    values = F.array(
        *[value.try_cast(value_type) for value in metric_cols.values()]
    ).alias("_values")
    overflow_exprs = [
        F.when(value.isNotNull() & value.try_cast(value_type).isNull(), name)
        for name, value in metric_cols.items()
    ]
    overflow_metrics = F.concat_ws(", ", *overflow_exprs).alias("too_large")
    wide_df = materialize(
        df.select(*group_cols, *entity_cols, values, overflow_metrics), "contestants"
    )
    group_stats = wide_df.groupBy(*group_cols).agg(
        F.count("*").alias("size"), F.count_if(F.col("too_large") != "").alias("unfit")
    )
    max_group_size, overflow_count = group_stats.agg(
        F.max("size"), F.sum("unfit")
    ).first()
    if overflow_count:
        sample_rows = (
            wide_df.filter(F.col("too_large") != "")
            .drop("_values")
            .take(_MAX_LOGGED_ROWS)
        )
        log.warning(
            "%d rows have unranked values beyond %s: %s",
            overflow_count,
            value_type.simpleString(),
            sample_rows,
        )
    partition_cols = [*group_cols, "_metric"]

    def unpivot_metrics(subset_df: DataFrame) -> DataFrame:
        long_df = subset_df.select(
            *group_cols,
            *entity_cols,
            F.posexplode("_values").alias("_metric", "metric_value"),
        )
        return long_df.filter(F.col("metric_value").isNotNull())

    def rank_small_groups(subset_df: DataFrame) -> DataFrame:
        """Rank by sorting. Repartition before unpivoting so each entity is shuffled as a single row."""
        return _rank_by_sorting(
            unpivot_metrics(
                subset_df.repartition(*group_cols) if group_cols else subset_df
            ),
            partition_cols,
            top_n,
        )

    if (max_group_size or 0) <= large_group:
        ranked = rank_small_groups(wide_df)
    else:
        large_group_keys = materialize(
            group_stats.filter(F.col("size") > large_group).select(*group_cols),
            "large-groups",
        )
        ranked = rank_small_groups(
            lookup(wide_df, large_group_keys, group_cols, "left_anti")
        )
        ranked = ranked.unionByName(
            _rank_by_extremes(
                unpivot_metrics(
                    lookup(wide_df, large_group_keys, group_cols, "left_semi")
                ),
                partition_cols,
                top_n,
            )
        )
    metric_name = F.array(*map(F.lit, metrics))[F.col("_metric")].alias("metric_name")
    return ranked.select(
        *group_cols, *entity_cols, metric_name, "metric_value", "rank_desc", "rank_asc"
    )


def _with_dense_ranks(scores: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add both dense ranks with a single sort, using ``rank_desc + rank_asc = distinct value count + 1``."""
    desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc("metric_value"))
    max_rank = F.max("rank_desc").over(Window.partitionBy(*partition_cols))
    ranked = scores.withColumn("rank_desc", F.dense_rank().over(desc_window))
    return ranked.withColumn("rank_asc", max_rank - F.col("rank_desc") + 1)


def _rank_by_sorting(
    scores: DataFrame, partition_cols: Sequence[str], top_n: int
) -> DataFrame:
    return _with_dense_ranks(scores, partition_cols).filter(
        F.least("rank_desc", "rank_asc") <= top_n
    )


def _rank_by_extremes(
    scores: DataFrame, partition_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Rank only the ``top_n`` highest and lowest distinct values, then join the ranks back to ``scores``."""
    distinct_values = scores.select(*partition_cols, "metric_value").distinct()
    highest = top_n_per_group(
        distinct_values, partition_cols, [F.desc("metric_value")], top_n
    )
    lowest = top_n_per_group(distinct_values, partition_cols, ["metric_value"], top_n)
    extremes = _with_dense_ranks(
        highest.unionByName(lowest).drop("place").distinct(), partition_cols
    )
    skipped_counts = distinct_values.groupBy(*partition_cols).agg(
        F.greatest(F.count("*") - 2 * top_n, F.lit(0)).alias("_skipped")
    )
    adjusted_ranks = {
        rank_col: (
            F.col(rank_col)
            + F.when(F.col(rank_col) > top_n, F.col("_skipped")).otherwise(0)
        ).cast("int")
        for rank_col in ("rank_desc", "rank_asc")
    }
    extremes = (
        lookup(extremes, skipped_counts, partition_cols)
        .withColumns(adjusted_ranks)
        .drop("_skipped")
    )
    return lookup(scores, extremes, [*partition_cols, "metric_value"])
