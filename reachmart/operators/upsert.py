"""Upsert source rows into a target table by key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.operators.joins import lookup


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    insert_only: Collection[str] = (),
    scope: DataFrame | None = None,
    on_insert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the result of merging ``source`` into ``target``. Both must be unique on ``key_cols``.

    Matched rows are updated with the source values, including nulls. ``insert_only`` columns and target-only
    columns keep their existing values. Target-only columns are null in inserted rows unless ``on_insert`` adds them.
    Target rows missing from the source are deleted only if they match ``scope``, the part of the table for which
    the source is authoritative.

    Avoids a full outer join so that Spark can broadcast a small source instead of shuffling the target.
    """
    update_cols = [
        name for name in source.columns if name not in (*key_cols, *insert_only)
    ]
    updates = source.select(
        *key_cols,
        *[F.col(name).alias(f"_new_{name}") for name in update_cols],
        F.lit(True).alias("_sent"),
    )
    joined = target
    if scope is not None:
        joined = lookup(
            joined,
            scope.distinct().withColumn("_covered", F.lit(True)),
            scope.columns,
            "left",
        )
    joined = lookup(joined, updates, key_cols, "left")
    if scope is not None:
        joined = joined.filter(F.col("_sent") | F.col("_covered").isNull())
    update_exprs = {
        name: f"if(_sent, `_new_{name}`, `{name}`) AS `{name}`" for name in update_cols
    }
    select_exprs = [update_exprs.get(name, f"`{name}`") for name in target.columns]
    inserts = lookup(source, target.select(*key_cols), key_cols, "left_anti")
    return joined.selectExpr(*select_exprs).unionByName(
        on_insert(inserts) if on_insert else inserts, allowMissingColumns=True
    )


def upsert_range_partitioned(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    insert_only: Collection[str] = (),
    scope: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert a source that is too large to broadcast. Return the merged target rows and the rows to insert.

    All inputs are range-partitioned on ``key_cols`` in a single shuffle. Both results share that shuffle and
    preserve its partitioning.
    """
    keep_action = F.lit(0)
    delete_action = F.lit(1)
    upsert_action = F.lit(2)

    def pack_rows(
        df: DataFrame, struct_name: str, columns: Sequence[str], action: Column
    ) -> DataFrame:
        values = F.struct(*[column for column in columns if column not in key_cols])
        return df.select(*key_cols, values.alias(struct_name), action.alias("_action"))

    change_dfs, scoped_target, action = (
        [pack_rows(source, "_sent", source.columns, upsert_action)],
        target,
        keep_action,
    )
    if scope is not None and set(scope.columns) == set(key_cols):
        change_dfs.append(scope.withColumn("_action", delete_action))
    elif scope is not None:
        scoped_target = lookup(
            target,
            scope.distinct().withColumn("_action", delete_action),
            scope.columns,
            "left",
        )
        action = F.coalesce("_action", keep_action)
    combined = pack_rows(scoped_target, "_stored", target.columns, action)
    for change_df in change_dfs:
        combined = combined.unionByName(change_df, allowMissingColumns=True)
    grouped = combined.repartitionByRange(*key_cols).groupBy(*key_cols)
    grouped = grouped.agg(
        *[F.max(name).alias(name) for name in ("_stored", "_sent", "_action")]
    )

    def merge_column(name: str) -> Column:
        if name in key_cols:
            return F.col(name)
        value = F.col("_stored")[name]
        if name in source.columns and name not in insert_only:
            value = F.when(
                F.col("_action") == upsert_action, F.col("_sent")[name]
            ).otherwise(value)
        return value.alias(name)

    retained = grouped.filter(
        F.isnotnull("_stored") & (F.col("_action") != delete_action)
    )
    inserts = grouped.filter(F.isnull("_stored") & (F.col("_action") == upsert_action))
    return retained.select(*map(merge_column, target.columns)), inserts.select(
        *key_cols, "_sent.*"
    ).select(*source.columns)


def label_changes(
    merged: DataFrame,
    original_target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Add a ``change`` column to a merged table: ``inserted``, ``updated`` (even if no value changed) or ``kept``."""
    joined = lookup(
        merged,
        original_target.select(*key_cols, F.lit(True).alias("_stored")),
        key_cols,
        "left",
    )
    joined = lookup(
        joined, source.select(*key_cols, F.lit(True).alias("_sent")), key_cols, "left"
    )
    change_type = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(F.col("_sent"), "updated")
        .otherwise("kept")
    )
    return joined.select(*merged.columns, change_type.alias("change"))


def first_load() -> Column:
    """Return which load (1 or 2) inserted the row, based on the second load's ``change`` column."""
    return F.when(F.col("change") == "inserted", 2).otherwise(1).alias("first_load")
