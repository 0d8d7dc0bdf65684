"""Publish warehouse tables to a relational database over JDBC.

Executors write staging tables in parallel. SQL statements then apply them in a single transaction, so loads
are atomic for readers. Text is never truncated: rows that exceed a length limit go to ``quarantined_<table>``.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import Enum
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VarcharType

from reachmart.scratch import materialize
from reachmart.warehouse.table import Table

log = logging.getLogger(__name__)

URL_SETTING = "spark.reachmart.database.url"

# Retryable SQLSTATE classes: connection errors, transaction rollbacks and timeouts.
TRANSIENT_SQLSTATE_PREFIXES = ("08", "40", "HYT")

# Maximum length, in code points, of a string key column with no declared length.
KEY_LENGTH = 255


class WriteMode(Enum):
    MERGE = "merge"
    REPLACE = "replace"
    APPEND = "append"


class Load(NamedTuple):
    table: Table
    rows: DataFrame
    mode: WriteMode = WriteMode.MERGE


@dataclass(frozen=True)
class Database:
    """JDBC client for a database that supports standard ``MERGE`` and compares text case-sensitively.

    ``properties``, such as ``user`` and ``password``, are passed to every connection. ``connections``
    limits the number of tasks that read or write concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 5000
    attempts: int = 5
    first_wait_seconds: float = 2.0

    def __post_init__(self) -> None:
        if not self.url or not self.url.startswith("jdbc:"):
            raise ValueError(f"a JDBC URL is needed; pass one or set {URL_SETTING}")

    @classmethod
    def from_settings(cls, spark: SparkSession, **options) -> Database:
        return cls(spark, spark.conf.get(URL_SETTING, None), **options)

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession) -> Database:
        return (
            cls.from_settings(spark)
            if spark.conf.get(URL_SETTING, None)
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession, **options) -> Database:
        """Create an embedded in-memory Derby database for local use without a server."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"executors can't reach an embedded database; set {URL_SETTING}"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark,
            f"jdbc:derby:memory:reachmart_{uuid.uuid4().hex};create=true",
            **options,
        )

    def publish(
        self, table: Table, df: DataFrame, mode: WriteMode = WriteMode.MERGE
    ) -> None:
        self.publish_together([Load(table, df, mode)])

    def publish_together(self, loads: Sequence[Load]) -> None:
        """Apply all loads atomically, parent tables first, creating missing tables from the DataFrame schemas.

        A merge matches keys exactly, and never updates the table's ``identity`` or ``insert_only`` columns.
        """
        staged_loads = [self._stage_load(load) for load in loads]

        def apply_staged_loads() -> None:
            with self.transaction() as statement:
                for table, _, mode in reversed(staged_loads):
                    if mode == WriteMode.REPLACE:
                        statement.execute(f"DELETE FROM {table.name}")
                for table, df, mode in staged_loads:
                    if mode == WriteMode.MERGE:
                        statement.execute(self._merge_sql(statement, table, df.columns))
                    else:
                        statement.execute(_build_insert_sql(table, df.columns))

        self.retrying(apply_staged_loads)

    def stage(
        self, name: str, df: DataFrame, text_lengths: Mapping[str, int] | None = None
    ) -> None:
        """Create or replace a table and verify its row count, since a task lost after committing writes twice."""
        expected_count = df.count()

        def write_and_verify() -> None:
            for _ in range(self.attempts):
                self._write(df, name, "overwrite", text_lengths or {})
                if self.count(name) == expected_count:
                    return
            raise RuntimeError(
                f"{name} never held exactly the {expected_count} rows sent to it"
            )

        self.retrying(write_and_verify)

    def count(self, name: str) -> int:
        with self.transaction() as statement:
            return _query_scalar(statement, f"SELECT COUNT(*) FROM {name}")

    def quarantined(self, table: Table) -> DataFrame:
        """Return the rows quarantined by the table's last load, with their ``reason``."""
        if self._exists(f"quarantined_{table.name}"):
            return self.spark.read.jdbc(
                self.url, f"quarantined_{table.name}", properties=dict(self.properties)
            )
        return (
            self.spark.read.schema(table.schema)
            .parquet()
            .withColumn("reason", F.lit(""))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a published table. Fact tables are read in parallel, with one JDBC partition per month."""
        properties = dict(self.properties)
        if table.dated_by is None:
            return self.spark.read.jdbc(self.url, table.name, properties=properties)
        month_expr = f'"{table.dated_by}" / 100'
        months_query = (
            f'(SELECT DISTINCT {month_expr} AS "month" FROM {table.name}) months'
        )
        months = [
            row.month
            for row in self.spark.read.jdbc(
                self.url, months_query, properties=properties
            ).collect()
        ]
        predicates = [
            f'"{table.dated_by}" BETWEEN {month}00 AND {month}99' for month in months
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates or None, properties=properties
        )
        return df.coalesce(self.connections)

    def retrying(self, operation: Callable[[], None]) -> None:
        """Run an idempotent operation up to ``attempts`` times, with exponential backoff on transient errors."""
        for attempt in range(1, self.attempts + 1):
            try:
                return operation()
            except Py4JJavaError as error:
                if attempt == self.attempts or not self._is_transient(
                    error.java_exception
                ):
                    raise
                delay = self.first_wait_seconds * 2 ** (attempt - 1)
                log.warning(
                    "transient database error on try %d of %d; waiting %.0f s",
                    attempt,
                    self.attempts,
                    delay,
                )
                time.sleep(delay)

    def _is_transient(self, cause) -> bool:
        def is_instance_of(class_name: str) -> bool:
            return self.spark._jvm.Class.forName(f"java.sql.{class_name}").isInstance(
                cause
            )

        while cause is not None:
            if is_instance_of("SQLTransientException") or is_instance_of(
                "SQLRecoverableException"
            ):
                return True
            if is_instance_of("SQLException") and (
                cause.getSQLState() or ""
            ).startswith(TRANSIENT_SQLSTATE_PREFIXES):
                return True
            cause = cause.getCause()
        return False

    def _write(
        self, df: DataFrame, name: str, mode: str, text_lengths: Mapping[str, int]
    ) -> None:
        """Write over JDBC, using VARCHAR for ``text_lengths`` since Spark's default LOBs can't be compared or indexed.

        Lengths are doubled because databases may count UTF-16 code units, and an emoji takes two.
        """
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.batch_rows
        )
        if column_types := ", ".join(
            f"`{column}` varchar({2 * length})"
            for column, length in text_lengths.items()
        ):
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, name, mode, dict(self.properties))

    def _stage_load(self, load: Load) -> Load:
        """Quarantine rows that exceed a length limit, stage the rest, and create the target table if missing."""
        table, df = load.table, materialize(load.rows, load.table.name)
        if load.mode == WriteMode.MERGE:
            table.check_source(df)
        lengths = {
            name: length
            for name, length in _get_max_text_lengths(table).items()
            if name in df.columns
        }
        if lengths:
            violations = [
                F.when(F.length(name) > limit, f"{name} exceeds {limit}")
                for name, limit in lengths.items()
            ]
            checked_df = df.withColumn("reason", F.concat_ws(", ", *violations))
            self.stage(
                f"quarantined_{table.name}", checked_df.filter(F.col("reason") != "")
            )
            df = checked_df.filter(F.col("reason") == "").drop("reason")
        self.stage(
            f"staged_{table.name}",
            df,
            {name: lengths[name] for name in table.key if name in lengths},
        )
        self.retrying(lambda: self._create(table, df, lengths))
        return load._replace(rows=df)

    def _create(
        self, table: Table, df: DataFrame, text_lengths: Mapping[str, int]
    ) -> None:
        if not self._exists(table.name):
            self._write(df.limit(0), table.name, "ignore", text_lengths)
            with self.transaction() as statement:
                statement.execute(
                    f"CREATE INDEX {table.name}_key ON {table.name} ({_join_quoted_names(table.key)})"
                )

    def _merge_sql(
        self, statement: JavaObject, table: Table, columns: Sequence[str]
    ) -> str:
        # SQL ignores trailing spaces in string comparisons, so append a sentinel to force an exact match.
        text_keys = [name for name in table.key if name in _get_max_text_lengths(table)]
        exact_matches = [
            f"""{{fn CONCAT(t."{name}", '.')}} = {{fn CONCAT(s."{name}", '.')}}"""
            for name in text_keys
        ]
        condition = " AND ".join(
            [*(f't."{name}" = s."{name}"' for name in table.key), *exact_matches]
        )
        exprs = _staging_cast_exprs(table, columns)
        if table.dated_by and table.identity in columns:
            # Fact IDs are never referenced, so new ones can be offset past those another warehouse published here.
            unmatched_sql = f"staged_{table.name} s WHERE NOT EXISTS (SELECT 1 FROM {table.name} t WHERE {condition})"
            max_id = _query_scalar(
                statement, f'SELECT MAX("{table.identity}") FROM {table.name}'
            )
            min_new_id = _query_scalar(
                statement, f'SELECT MIN(s."{table.identity}") FROM {unmatched_sql}'
            )
            exprs[table.identity] += f" + {max(max_id - min_new_id + 1, 0)}"
        update_columns = [
            name
            for name in columns
            if name not in (*table.key, table.identity, *table.insert_only)
        ]
        assignments = ", ".join(f'"{name}" = {exprs[name]}' for name in update_columns)
        return (
            f"MERGE INTO {table.name} t USING staged_{table.name} s ON {condition} "
            + (f"WHEN MATCHED THEN UPDATE SET {assignments} " if update_columns else "")
            + f"WHEN NOT MATCHED THEN INSERT ({_join_quoted_names(columns)}) VALUES ({', '.join(exprs.values())})"
            + (";" if self.url.startswith("jdbc:sqlserver") else "")
        )

    def _exists(self, name: str) -> bool:
        with self.transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
        finally:
            connection.close()


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _staging_cast_exprs(table: Table, columns: Sequence[str]) -> dict[str, str]:
    """Map each column of the staging table ``s`` to a SQL expression of the target column's type."""
    casts = {
        name: f'CAST(s."{name}" AS VARCHAR({2 * length}))'
        for name, length in _get_max_text_lengths(table).items()
    }
    return {name: casts.get(name, f's."{name}"') for name in columns}


def _build_insert_sql(table: Table, columns: Sequence[str]) -> str:
    select_list = ", ".join(_staging_cast_exprs(table, columns).values())
    return f"INSERT INTO {table.name} ({_join_quoted_names(columns)}) SELECT {select_list} FROM staged_{table.name} s"


def _query_scalar(statement: JavaObject, query: str) -> int:
    """Run a scalar query and return its integer result, or 0 for NULL."""
    result = statement.executeQuery(query)
    result.next()
    return result.getLong(1)


def _get_max_text_lengths(table: Table) -> dict[str, int]:
    """Return the maximum length, in code points, of each string key and VARCHAR column."""
    key_lengths = {
        name: KEY_LENGTH
        for name in table.key
        if table.schema[name].dataType == StringType()
    }
    varchar_columns = [
        column for column in table.declared if isinstance(column.dataType, VarcharType)
    ]
    return key_lengths | {
        column.name: column.dataType.length for column in varchar_columns
    }
