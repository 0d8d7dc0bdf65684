"""Helpers for comparing Spark results with reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from reachmart.sources.schemas import RAW_TABLES
from reachmart.sql_definitions import build_standalone_sql
from reachmart.warehouse.store import Warehouse
from reachmart.warehouse.table import Table


def run_sql(
    folder: str | Path,
    statement: str,
    predicate: str = "true",
    filtered_table: str | None = None,
) -> pa.Table:
    """Run SQL on the raw tables in DuckDB, applying ``predicate`` to ``filtered_table``, or to all tables by default."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in RAW_TABLES:
            table_predicate = predicate if filtered_table in (None, table) else "true"
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet' WHERE {table_predicate}"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(
    folder: str | Path,
    query: str,
    predicate: str = "true",
    filtered_table: str | None = None,
) -> pa.Table:
    """Run a SELECT that may reference the library's SQL definitions. See ``run_sql`` for filtering."""
    return run_sql(folder, build_standalone_sql(query), predicate, filtered_table)


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted ascending with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    records = zip(
        *[table[name].to_pylist() for name in columns or table.column_names],
        strict=True,
    )
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for got, want in zip(
        rows(actual, *sort_columns), rows(expected, *sort_columns), strict=True
    ):
        assert got == want or all(
            map(_is_close, got, want)
        ), f"{sort_columns}\n{got}\n{want}"


def assert_valid_ids(table: pa.Table, column: str) -> None:
    ids = table[column].to_pylist()
    assert len(set(ids)) == len(ids)
    assert all(value > 0 for value in ids)


def list_table_files(warehouse: Warehouse, table: Table, *months: int) -> set[str]:
    """Return a table's data files. File names are unique, so equal sets mean that nothing was rewritten."""
    return set(warehouse.read(table, months or None).inputFiles())


@contextmanager
def on_every_write(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call ``inspect`` with the physical plan of every write in this context, including intermediate tables."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        inspect(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield


@contextmanager
def plans_written() -> Iterator[list[str]]:
    plans: list[str] = []
    with on_every_write(plans.append):
        yield plans


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
