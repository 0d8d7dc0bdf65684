"""Create, stage, overwrite and merge warehouse tables."""

from __future__ import annotations

import re
import sys
import time
import uuid
from collections.abc import Callable, Collection
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.dates import create_date_keys_df
from reachmart.operators.joins import lookup
from reachmart.operators.numbering import assign_ids
from reachmart.operators.upsert import label_changes, upsert, upsert_range_partitioned
from reachmart.scratch import new_scratch_path
from reachmart.sources import folders
from reachmart.warehouse import loads
from reachmart.warehouse.loads import (
    PERIOD_COLUMN,
    get_current_folders,
    find_superseded_folders,
    whole_month,
)
from reachmart.warehouse.table import Table, to_nullable_ddl

STAGING = "staging"
QUARANTINE = "quarantine"
DASHBOARD = "dashboard"

# Namespace for internal job state. Its tables are not registered in the catalog.
STATE = "state"

MONTH_COLUMN = "month_id"

# Fact tables use monthly partitions up to this size, since smaller files cost more to list and open than pruning saves.
MONTH_BYTES_SETTING = "spark.reachmart.warehouse.maxMonthBytes"
MONTH_BYTES = 16 << 20


class Warehouse:
    """Parquet tables under ``root``, registered in the catalog as ``<name>_<namespace>.<table>``.

    Fact tables are partitioned by day, or by month while they are small. Each write puts the affected partitions
    in a new folder and then updates their catalog locations. The files are the source of truth: a new session
    re-registers the tables by calling ``create``. Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "mart"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name has lower-case letters, digits and underscores, unlike {name!r}"
            )
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.name = name
        self._namespaces: set[str] = set()
        self._created: set[Table] = set()
        self._own_loads: set[str] = set()
        self._superseded_since: dict[str, float] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def catalog_name(self, table: Table) -> str:
        return f"{self._namespace(table.namespace)}.{table.name}"

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.namespace}/{table.name}"

    def periods(self, table: Table) -> dict[int, str]:
        """Return the current path of each partition, keyed by period."""
        return get_current_folders(self.spark, self.location(table))

    def create(self, *tables: Table) -> None:
        """Create missing namespaces and tables, and register any partitions written by earlier sessions."""
        for table in tables:
            if table not in self._created:
                folders.mkdirs(self.spark, self.location(table))
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.catalog_name(table)} ({to_nullable_ddl(table.schema)}) "
                    f"USING parquet PARTITIONED BY ({MONTH_COLUMN} int, {PERIOD_COLUMN} int) LOCATION {_quote_sql_string(self.location(table))}"
                )
                self._point_partitions(table, self.periods(table))
                self._created.add(table)

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``months``. Later writes do not affect the result."""
        partitions = self.periods(table).items()
        return self._scan(
            table,
            [
                path
                for period, path in partitions
                if months is None or period // 100 in months
            ],
        )

    def read_days(self, table: Table, days: Collection[int]) -> DataFrame:
        """Read the rows for ``days``, scanning only the partitions that contain them."""
        return table.on_days(
            self._scan(table, self._holding(table, days).values()), days
        )

    def read_named(self, namespace: str, name: str) -> DataFrame:
        """Read any written table by name, including staging tables, without a ``Table`` definition."""
        paths = get_current_folders(
            self.spark, f"{self.root}/{namespace}/{name}"
        ).values()
        if not any(folders.glob_paths(self.spark, path, "*.parquet") for path in paths):
            raise LookupError(f"{self.root} has no rows in {namespace}.{name}")
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def stage(self, name: str, df: DataFrame, namespace: str = STAGING) -> DataFrame:
        """Create or replace a table with the schema and rows of ``df``, and read it back."""
        load_path = loads.write_undated_load(df, f"{self.root}/{namespace}/{name}")
        self._own_loads.add(load_path)
        path = f"{load_path}/{PERIOD_COLUMN}=0"
        if namespace != STATE:
            table_name = f"{self._namespace(namespace)}.{name}"
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            self.spark.sql(
                f"CREATE TABLE {table_name} ({to_nullable_ddl(df.schema)}) USING parquet LOCATION {_quote_sql_string(path)}"
            )
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite all rows, keeping the table definition."""
        partitions = self.periods(table)
        self._write(
            table,
            assign_ids(df, table.key, table.identity) if table.identity else df,
            partitions,
            partitions,
        )

    def rewrite(
        self,
        table: Table,
        days: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Rewrite the partitions containing ``days`` by applying ``transform``, which may add rows for those days.

        Set ``clustered`` if the transformed rows are already clustered by day, to avoid another shuffle.
        """
        if days:
            partitions = self._holding(table, days)
            self._write(
                table,
                transform(self._scan(table, partitions.values())),
                days,
                partitions,
                clustered,
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking their keys."""
        self.rewrite(
            table, table.days_of(df), lambda target_df: target_df.unionByName(df)
        )

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        scope: DataFrame | None = None,
        days: Collection[int] | None = None,
    ) -> None:
        """Merge ``source_df`` into the table by key (see ``upsert``), rewriting only the affected partitions.

        The source is read more than once, so it should be staged. For fact tables, ``scope`` must include the date column.
        Passing ``days`` skips the key validation pass: keys must be valid, and ``days`` must cover source and scope.
        """
        if table.dated_by not in (None, *table.key):
            raise ValueError(
                f"a row of {table.name} can move to another day, so the table can only be replaced"
            )
        if days is None:
            days = table.check_source(source_df) | (
                set() if scope is None else table.days_of(scope)
            )

        def assign_surrogate_keys(inserts_df: DataFrame) -> DataFrame:
            return (
                assign_ids(
                    inserts_df, table.key, table.identity, above=self._last_id(table)
                )
                if table.identity
                else inserts_df
            )

        conformed_df = table.conform(source_df)
        partitions = self._holding(table, days)

        def merge_range_partitioned(target_df: DataFrame) -> DataFrame:
            """Upsert into existing partitions. Rows for days with no partition are inserts and skip key matching."""
            existing_days = {
                day
                for day in days
                if day in partitions or whole_month(day) in partitions
            }
            merge_key = [
                table.dated_by,
                *[name for name in table.key if name != table.dated_by],
            ]
            existing_scope = (
                None if scope is None else table.on_days(scope, existing_days)
            )
            merged_df, inserts_df = upsert_range_partitioned(
                target_df,
                table.on_days(conformed_df, existing_days),
                merge_key,
                [table.identity],
                existing_scope,
            )
            inserts_df = assign_surrogate_keys(
                inserts_df.unionByName(
                    table.on_days(conformed_df, set(days) - existing_days)
                )
            )
            return merged_df.unionByName(
                inserts_df.hint("rebalance", table.dated_by), allowMissingColumns=True
            )

        if (
            partitions
            and table.dated_by
            and _estimate_largest_input_bytes(conformed_df)
            > _get_broadcast_threshold(self.spark)
        ):
            self.rewrite(table, days, merge_range_partitioned, clustered=True)
        elif partitions:
            self.rewrite(
                table,
                days,
                lambda target_df: upsert(
                    target_df,
                    conformed_df,
                    table.key,
                    [table.identity],
                    scope,
                    assign_surrogate_keys,
                ),
            )
        elif days:
            self._write(table, assign_surrogate_keys(conformed_df), days, replacing=())

    def load(
        self, table: Table, df: DataFrame, overwrite_days: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the staging table with ``df``, merge it into ``table``, and return the staged rows.

        For date keys in ``overwrite_days``, such as week starts, existing rows missing from ``df`` are deleted.
        """
        self.create(table)
        staged_df = self.stage(table.name, df)
        scope = (
            None
            if overwrite_days is None
            else create_date_keys_df(self.spark, overwrite_days, table.dated_by)
        )
        self.merge(table, staged_df, scope, overwrite_days)
        return staged_df

    def replace_days(self, table: Table, df: DataFrame, days: Collection[int]) -> None:
        """Overwrite the rows for ``days``. Only for tables without an identity column."""
        other_days_filter = f"_day NOT IN ({', '.join(map(str, days))})"
        conformed_df = table.conform(df, complete=True)
        self.rewrite(
            table,
            days,
            lambda target_df: target_df.withColumn("_day", table.day())
            .filter(other_days_filter)
            .drop("_day")
            .union(conformed_df),
        )

    def load_and_compare(self, table: Table, df: DataFrame) -> DataFrame:
        """Run ``load`` and return the full table, with each row's change type in the ``change`` column."""
        before_df = self.read(table)
        staged_df = self.load(table, df)
        return label_changes(self.read(table), before_df, staged_df, table.key)

    def with_ids(self, df: DataFrame, *dimensions: Table) -> DataFrame:
        """Left join each dimension on its natural key to add its surrogate key. Unmatched rows get null."""
        for dimension in dimensions:
            df = lookup(
                df,
                self.read(dimension).select(*dimension.key, dimension.identity),
                dimension.key,
                "left",
            )
        return df

    def superseded(self) -> list[str]:
        """List folders that no table references. They are safe to delete once all earlier queries have finished."""
        table_locations = set(
            map(dirname, folders.glob_paths(self.spark, self.root, "*/*/load=*"))
        )
        return [
            path
            for location in sorted(table_locations)
            for path in find_superseded_folders(self.spark, location)
        ]

    def remove_own_superseded(self, retention_seconds: float = 0) -> None:
        """Delete the ``superseded`` folders written by this instance, leaving those of other runs untouched.

        Outside the staging and state namespaces, folders are kept for ``retention_seconds`` after first being detected.
        """
        now = time.monotonic()
        internal_roots = (f"{self.root}/{STAGING}", f"{self.root}/{STATE}")
        for location in set(map(dirname, self._own_loads)):
            for path in find_superseded_folders(self.spark, location):
                age = now - self._superseded_since.setdefault(path, now)
                if self._own_loads & {path, dirname(path)} and (
                    age >= retention_seconds or dirname(location) in internal_roots
                ):
                    folders.remove(self.spark, path)
                    del self._superseded_since[path]

    def _namespace(self, namespace: str) -> str:
        name = f"{self.name}_{namespace}"
        location = f"{self.root}/{namespace}"
        if name not in self._namespaces:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {name} COMMENT {_quote_sql_string(self.root)} LOCATION {_quote_sql_string(location)}"
            )
            owner = self.spark.catalog.getDatabase(name).description
            if owner != self.root:
                raise ValueError(
                    f"namespace {name} belongs to {owner or 'someone else'}; choose another name"
                )
            self._namespaces.add(name)
        return name

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _holding(self, table: Table, days: Collection[int]) -> dict[int, str]:
        candidate_periods = {*days, *map(whole_month, days)}
        return {
            period: path
            for period, path in self.periods(table).items()
            if period in candidate_periods
        }

    def _by_day(self, table: Table, df: DataFrame, days: Collection[int]) -> bool:
        """Return whether to partition by day. After one write exceeds the size limit, all later ones split the months they touch."""
        num_months = max(len(set(map(whole_month, days))), 1)
        max_bytes = num_months * int(
            self.spark.conf.get(MONTH_BYTES_SETTING, str(MONTH_BYTES))
        )
        return (
            any(period != whole_month(period) for period in self.periods(table))
            or _estimate_largest_input_bytes(df) > max_bytes
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[int],
        replacing: Collection[int],
        clustered: bool = False,
    ) -> None:
        """Write ``df``, matching columns by name. Rebalancing splits large partitions into evenly sized tasks and files."""
        df = table.conform(df, complete=True)
        location = self.location(table)
        if table.dated_by:
            period = (
                table.day()
                if self._by_day(table, df, days)
                else table.day() - F.pmod(table.day(), F.lit(100))
            )
            df = df.withColumn(PERIOD_COLUMN, period)
            load_path = loads.write_load(
                df if clustered else df.hint("rebalance", PERIOD_COLUMN),
                location,
                replacing,
            )
        else:
            load_path = loads.write_undated_load(df, location)
        self._own_loads.add(load_path)
        if table in self._created:
            written_partitions = {
                period: path
                for period, path in self.periods(table).items()
                if dirname(path) == load_path
            }
            self._point_partitions(table, written_partitions)
        elif table.namespace != STATE:
            self.create(table)

    def _point_partitions(self, table: Table, paths: dict[int, str]) -> None:
        if not paths:
            return
        name = self.catalog_name(table)
        registered_specs = {
            row.partition.replace("/", ", ")
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        locations = {
            f"{MONTH_COLUMN}={period // 100}, {PERIOD_COLUMN}={period}": _quote_sql_string(
                path
            )
            for period, path in paths.items()
        }
        for spec in locations.keys() & registered_specs:
            self.spark.sql(
                f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {locations[spec]}"
            )
        if add_clauses := [
            f"PARTITION ({spec}) LOCATION {path}"
            for spec, path in locations.items()
            if spec not in registered_specs
        ]:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")

    def _last_id(self, table: Table) -> int:
        """Read the maximum surrogate key from the Parquet footers, so daily merges avoid a full table scan."""
        if not (table.identity and (paths := self.periods(table).values())):
            return 0
        pushdown_session = self.spark.newSession()
        pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
        pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        ids_df = pushdown_session.read.schema(f"{table.identity} bigint").parquet(
            *paths, recursiveFileLookup=True
        )
        return ids_df.agg(F.max(table.identity)).first()[0] or 0


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _estimate_largest_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest input in the logical plan, ignoring inputs of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    return max((size for size in sizes if size < sys.maxsize), default=0)
