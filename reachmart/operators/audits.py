"""Data quality checks for constraints that a relational database enforces but Parquet does not."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.numbers import or_zero


@dataclass(frozen=True)
class Check:
    """A column constraint: ``unique``, ``not_null``, ``length``, ``precision`` or ``foreign_key``.

    ``limit`` is the maximum number of code points for ``length`` and the exclusive upper bound on the absolute
    value for ``precision``. Only ``unique`` supports multiple columns, and nulls violate only ``not_null``.
    """

    rule: str
    columns: tuple[str, ...]
    limit: int | None = None

    def offends(self) -> Column:
        """Return the row-level violation predicate. Always false for key constraints, which depend on other rows."""
        value = F.col(self.columns[0])
        match self.rule:
            case "not_null":
                return value.isNull()
            case "length":
                return F.length(value) > self.limit
            case "precision":
                return F.abs(value) >= self.limit
            case "unique" | "foreign_key":
                return F.lit(False)
        raise ValueError(f"unknown rule {self.rule!r}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def count_violations(
    table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with ``rows_checked`` and ``violations``.

    The table is scanned once per unique key; all other checks run in the first scan.
    """
    unique_checks = [check for check in checks if check.rule == "unique"]
    row_checks = [check for check in checks if check.rule != "unique"]
    results = [
        _run_checks_in_one_pass(
            df, unique_checks[0] if unique_checks else None, row_checks
        ),
        *[_run_checks_in_one_pass(df, check, []) for check in unique_checks[1:]],
    ]
    return union_all(results).select(F.lit(table_name).alias("table_name"), "*")


def _run_checks_in_one_pass(
    df: DataFrame, unique_check: Check | None, checks: Sequence[Check]
) -> DataFrame:
    count_exprs = [
        F.count_if(check.offends()).alias(f"_offending_{i}")
        for i, check in enumerate(checks)
    ]
    group_counts = df.groupBy(*(unique_check.columns if unique_check else ())).agg(
        F.count("*").alias("_rows"), *count_exprs
    )
    violation_counts = {
        check: F.col(f"_offending_{i}") for i, check in enumerate(checks)
    }
    if unique_check:
        is_duplicate = reduce(
            operator.and_, map(F.isnotnull, unique_check.columns), F.col("_rows") > 1
        )
        violation_counts[unique_check] = F.when(is_duplicate, F.col("_rows"))
    results = [
        F.struct(
            F.lit(", ".join(check.columns)).alias("column_name"),
            F.lit(check.rule).alias("rule"),
            or_zero(F.sum("_rows")).alias("rows_checked"),
            or_zero(F.sum(count)).alias("violations"),
        )
        for check, count in violation_counts.items()
    ]
    return group_counts.agg(F.array(*results).alias("findings")).select(
        F.inline("findings")
    )


def find_orphans(
    children: Mapping[str, tuple[DataFrame, Mapping[str, str]]],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return foreign key values with no parent row, and the number of ``child_rows`` referencing each.

    ``parents`` maps table names to single-column DataFrames of keys. ``children`` maps table names to a DataFrame
    and a mapping from foreign key column to parent table. Null keys are ignored. Each child is scanned once and
    aggregated by value before the join, so skewed keys add no extra cost.
    """

    def unpivot_foreign_keys(
        child: str, df: DataFrame, foreign_keys: Mapping[str, str]
    ) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent"),
                F.col(column).cast("string").alias("value"),
            )
            for column, parent in foreign_keys.items()
        ]
        return df.select(F.lit(child).alias("child"), F.inline(F.array(*key_structs)))

    child_keys = union_all(
        unpivot_foreign_keys(child, df, foreign_keys)
        for child, (df, foreign_keys) in children.items()
    )
    child_keys = (
        child_keys.filter(F.col("value").isNotNull())
        .groupBy("child", "column_name", "parent", "value")
        .count()
    )
    parent_keys = union_all(
        keys.select(
            F.lit(parent).alias("parent"), keys[0].cast("string").alias("value")
        )
        for parent, keys in parents.items()
    )
    return child_keys.join(
        parent_keys.distinct(), ["parent", "value"], "left_anti"
    ).select(
        "child",
        "column_name",
        F.col("value").alias("missing_value"),
        F.col("count").alias("child_rows"),
    )
