"""Warehouse table metadata: schema, keys, partitioning and constraints."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from reachmart.functions.dates import date_key
from reachmart.operators.audits import Check


def to_nullable_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string in which every column is nullable."""
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )


class InvalidSourceKeysError(ValueError):
    """Raised when a merge source has null or duplicate keys."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, grain, partitioning and constraints.

    ``columns`` is a DDL string. Its length and ``not null`` constraints, like ``unique`` and ``parents`` (foreign
    keys, mapping column to ``table.column``), are audited, not enforced: violating rows are stored and reported.
    ``identity`` names a surrogate key that is assigned on insert and never changes. ``insert_only`` columns may be
    edited in a published copy, so publishing never updates them.

    Fact tables are partitioned by their ``dated_by`` column. All other tables have a single partition, 0.
    """

    namespace: str
    name: str
    columns: str
    key: tuple[str, ...]
    dated_by: str | None = None
    identity: str | None = None
    insert_only: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def declared(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def schema(self) -> StructType:
        """The storage schema, with all columns nullable and varchar widened to string."""
        return StructType(
            [
                StructField(
                    column.name,
                    (
                        StringType()
                        if isinstance(column.dataType, VarcharType)
                        else column.dataType
                    ),
                )
                for column in self.declared
            ]
        )

    def conform(self, df: DataFrame, complete: bool = False) -> DataFrame:
        """Select and cast columns to match the schema. Missing columns are omitted, or null-filled if ``complete``."""
        quoted_names = {name: f"`{name}`" for name in df.columns}
        columns = [
            column for column in self.schema if complete or column.name in quoted_names
        ]
        return df.selectExpr(
            *[
                f"CAST({quoted_names.get(c.name, 'NULL')} AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in columns
            ]
        )

    def day(self) -> Column:
        """Return each row's date key as ``yyyyMMdd``, or 0 if it has no date."""
        if self.dated_by is None:
            return F.lit(0)
        is_date = isinstance(self.schema[self.dated_by].dataType, DateType)
        return F.coalesce(
            date_key(self.dated_by) if is_date else self.dated_by, F.lit(0)
        )

    def days_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct date keys in ``df``. The result is small, with at most one per calendar day."""
        return (
            set(df.agg(F.collect_set(self.day())).first()[0]) if self.dated_by else {0}
        )

    def on_days(self, df: DataFrame, days: Collection[int]) -> DataFrame:
        """Filter ``df`` to the given date keys."""
        days_sql = ", ".join(map(str, days)) or "NULL"
        return (
            df.withColumn("_day", self.day())
            .filter(f"_day IN ({days_sql})")
            .drop("_day")
        )

    def checks(self) -> list[Check]:
        """Build the uniqueness, not-null, length and precision checks from the table definition."""
        unique_columns = (*self.unique, self.identity) if self.identity else self.unique
        checks = [
            Check("unique", self.key),
            *[Check("unique", (name,)) for name in unique_columns],
        ]
        for column in self.declared:
            if not column.nullable:
                checks.append(Check("not_null", (column.name,)))
            if isinstance(column.dataType, VarcharType):
                checks.append(Check("length", (column.name,), column.dataType.length))
            if isinstance(column.dataType, DecimalType):
                integer_digits = column.dataType.precision - column.dataType.scale
                checks.append(Check("precision", (column.name,), 10**integer_digits))
        return checks

    def check_source(self, source_df: DataFrame) -> set[int]:
        """Reject a source with null or duplicate keys, and return its date keys, collected in the same pass."""
        required_columns = [
            name for name in self.key if not self.declared[name].nullable
        ]
        has_null = reduce(operator.or_, map(F.isnull, required_columns), F.lit(False))
        key_counts_df = source_df.groupBy(*self.key).agg(
            F.count("*").alias("_rows"), F.min(self.day()).alias("_day")
        )
        summary_df = key_counts_df.agg(
            F.count_if(has_null), F.count_if(F.col("_rows") > 1), F.collect_set("_day")
        )
        null_count, duplicate_count, days = summary_df.first()
        if null_count or duplicate_count:
            raise InvalidSourceKeysError(
                f"the source of {self.name} has {null_count} null and {duplicate_count} repeated keys {self.key}"
            )
        return set(days)
