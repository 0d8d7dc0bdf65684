from __future__ import annotations

import gzip
import json
from dataclasses import replace
from datetime import date

import pytest
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from reachmart.sources.database import Database, Load, WriteMode
from reachmart.sources.landing import ingest
from reachmart.sources.raw import RawTables
from reachmart.warehouse.table import InvalidSourceKeysError, Table
from tests.compare import plans_written, rows
from tests.landed import at, make_df

EDGE_CASE_TEXT = st.text(st.sampled_from(" \t\r\n\"',\\#aé😀\x00﻿"), max_size=6)
PUBLISHED_TABLE = Table(
    "demo",
    "published",
    "k varchar(9) not null, date_id int not null, v bigint",
    ("k", "date_id"),
    dated_by="date_id",
)


def test_ingest_counts_all_lines_and_deduplicates_responses(spark, tmp_path):
    def make_json_line(response_id: int, status: int = 200) -> str:
        envelope = {
            "response_id": response_id,
            "pulled_at": "2025-01-01T00:00:00",
            "http_status": status,
        }
        return json.dumps(envelope | {"body": {"lists": [{"id": "A"}, None]}})

    pages, accounts = tables = ["mail_list_pages", "mail_accounts"]
    for table in tables:
        (tmp_path / "landing" / table).mkdir(parents=True)
    # Synthetic batch with a duplicate, a failed response and a truncated line.
    (tmp_path / "landing" / pages / "1.json").write_text(
        "\n".join(
            [
                make_json_line(1),
                make_json_line(1),
                make_json_line(2, 500),
                make_json_line(3)[:40],
            ]
        )
    )
    raw = RawTables(spark, str(tmp_path / "raw"))
    for has_new_files in (True, False):
        with plans_written() as plans:
            counts_df = ingest(str(tmp_path / "landing"), raw, tables)
        assert bool(plans) == has_new_files
        assert rows(counts_df) == [
            (accounts, 0, 0, 0, 0, 0, None),
            (pages, 4, 1, 1, 1, 1, 2),
        ]
    (tmp_path / "landing" / pages / "2.json").write_text(
        f"{make_json_line(3)}\n{make_json_line(1)}\n"
    )
    assert rows(ingest(str(tmp_path / "landing"), raw, [pages])) == [
        (pages, 6, 1, 2, 1, 2, 4)
    ]

    stored_df = spark.read.parquet(raw.path(pages))
    assert rows(stored_df, "response_id", "outcome") == [
        (1, "accepted"),
        (2, "failed"),
        (3, "accepted"),
    ]
    assert rows(raw.read(pages), "pulled_at") == [(at("2025-01-01"),)] * 3
    assert rows(spark.read.parquet(f"{raw.folder}/malformed/{pages}")) == [
        (make_json_line(3)[:40],)
    ]
    assert raw.read(accounts).select("body.email").isEmpty()


def test_gzip_ingest_shuffles_only_duplicate_responses(spark, tmp_path):
    # Synthetic batch with the same response delivered twice.
    line = json.dumps(
        {"response_id": 1, "http_status": 200, "body": {"lists": [{"id": "A"}, None]}}
    )
    table = "mail_list_pages"
    (tmp_path / table).mkdir()
    (tmp_path / table / "1.json.gz").write_bytes(
        gzip.compress(f"{line}\n{line}\n".encode())
    )
    with plans_written() as plans:
        counts_df = ingest(
            str(tmp_path), RawTables(spark, str(tmp_path / "raw")), [table]
        )
    assert rows(counts_df) == [(table, 2, 0, 1, 0, 1, 2)]
    dedup_plans = [
        plan.split("Exchange hashpartitioning(response_id")
        for plan in plans
        if "row_number()" in plan
    ]
    assert len(dedup_plans) == 3
    assert all(
        "LeftAnti" in unshuffled and "LeftSemi" in shuffled
        for unshuffled, shuffled in dedup_plans
    )


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, first_wait_seconds=0)


@pytest.fixture
def days(spark):
    return lambda *values: make_df(spark, "k string, date_id int, v bigint", values)


def test_publish_upserts_by_case_sensitive_key(database, days):
    database.publish(PUBLISHED_TABLE, days(("a", 20250101, 1), ("b", 20250101, 2)))
    for _ in range(2):
        database.publish(
            PUBLISHED_TABLE,
            days(("a", 20250101, None), ("A", 20250101, 3), ("a", 20250201, 4)),
        )
        assert rows(database.read(PUBLISHED_TABLE)) == [
            ("A", 20250101, 3),
            ("a", 20250101, None),
            ("a", 20250201, 4),
            ("b", 20250101, 2),
        ]


def test_rejected_load_leaves_database_unchanged(database, days):
    with database.transaction() as statement:
        statement.execute(
            'CREATE TABLE published ("k" VARCHAR(9), "date_id" INT, "v" DECIMAL(2))'
        )
    database.publish(PUBLISHED_TABLE, days(("a", 20250101, 1)))
    with pytest.raises(Py4JJavaError):
        database.publish(
            PUBLISHED_TABLE,
            days(("a", 20250101, 2), ("b", 20250101, 3), ("c", 20250101, 100)),
        )
    with pytest.raises(InvalidSourceKeysError):
        database.publish(PUBLISHED_TABLE, days(("a", 20250101, 2), ("a", 20250101, 3)))
    assert rows(database.read(PUBLISHED_TABLE)) == [("a", 20250101, 1)]


def test_merge_preserves_ids_and_insert_only_columns_and_quarantines_oversized_text(
    spark, database
):
    columns = "id bigint, k varchar(2) not null, date_id int not null, note varchar(3), edited bigint"
    table = Table(
        "demo",
        "noted",
        columns,
        ("k", "date_id"),
        "date_id",
        identity="id",
        insert_only=("edited",),
    )

    def publish(*values: tuple) -> None:
        notes = [
            (row_id, key, 20250101, note, None)
            for row_id, (key, note) in enumerate(values, 1)
        ]
        database.publish(
            table,
            make_df(
                spark,
                "id bigint, k string, date_id int, note string, edited bigint",
                notes,
            ),
        )

    publish(("a", "one"), ("b", "two"))
    with database.transaction() as statement:
        statement.execute('UPDATE noted SET "edited" = 7')
    for _ in range(2):
        publish(("a ", "😀😀😀"), ("a", None), ("b", "four"), ("abc", ""))
        stored_rows = rows(database.read(table), "id", "k", "note", "edited")
        assert stored_rows == [
            (1, "a", None, 7),
            (2, "b", "two", 7),
            (3, "a ", "😀😀😀", None),
        ]
    assert rows(database.quarantined(table), "k", "reason") == [
        ("abc", "k exceeds 2"),
        ("b", "note exceeds 3"),
    ]


def test_bulk_merge_preserves_long_text(spark, database):
    table = Table(
        "demo",
        "described",
        "k varchar(9) not null, title varchar(9), description string",
        ("k",),
    )
    for start in (0, 50):
        values = [
            (str(n), f"é😀{start}", f"{start}😀" * n**2 or None)
            for n in range(start, start + 100)
        ]
        source_df = make_df(spark, "k string, title string, description string", values)
        database.publish(table, source_df)
    assert rows(database.read(table).filter("int(k) >= 50")) == rows(source_df)


def test_publish_is_atomic_across_tables_and_supports_replace_and_append(
    database, days
):
    narrow_table = replace(PUBLISHED_TABLE, name="narrow")
    with database.transaction() as statement:
        statement.execute(
            'CREATE TABLE narrow ("k" VARCHAR(9), "date_id" INT, "v" DECIMAL(2))'
        )
    database.publish(PUBLISHED_TABLE, days(("stale", 20250101, 1)))
    with pytest.raises(Py4JJavaError):
        database.publish_together(
            [
                Load(PUBLISHED_TABLE, days(), WriteMode.REPLACE),
                Load(narrow_table, days(("a", 20250101, 100))),
            ]
        )
    assert rows(database.read(PUBLISHED_TABLE), "k") == [("stale",)]
    for mode in (WriteMode.REPLACE, WriteMode.APPEND):
        database.publish(PUBLISHED_TABLE, days(("new", 20250101, 2)), mode)
    assert rows(database.read(PUBLISHED_TABLE), "k") == [("new",), ("new",)]
    database.publish(PUBLISHED_TABLE, days(), WriteMode.REPLACE)
    assert database.count(PUBLISHED_TABLE.name) == 0


def test_missing_connection_setting_fails_fast(spark):
    with pytest.raises(ValueError, match="spark.reachmart.database.url"):
        Database.from_settings(spark)


@pytest.mark.parametrize(
    "state, failures, tries", [("40001", 2, 3), ("08006", 9, 4), ("42000", 9, 1)]
)
def test_retries_only_transient_errors_up_to_max_attempts(
    spark, database, state, failures, tries
):
    java, calls = spark._jvm.java, []

    def run_flaky_operation() -> None:
        calls.append(None)
        if len(calls) <= failures:
            java.util.concurrent.CompletableFuture.failedFuture(
                java.sql.SQLException("made up", state)
            ).get()

    if failures < tries:
        replace(database, attempts=4).retrying(run_flaky_operation)
    else:
        with pytest.raises(Py4JJavaError):
            replace(database, attempts=4).retrying(run_flaky_operation)
    assert len(calls) == tries
