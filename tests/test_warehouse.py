from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reachmart import scratch
from reachmart.plans.overview.audits import audit_stored_tables, find_stored_orphans
from reachmart.warehouse.store import MONTH_BYTES_SETTING, Warehouse
from reachmart.warehouse.table import InvalidSourceKeysError, Table
from reachmart.warehouse.tables import STAR_SCHEMA, VIDEO_DAILY, VIDEO_DIM
from tests.compare import list_table_files, plans_written, rows
from tests.landed import make_df

FACT = Table(
    "demo",
    "fact",
    "id bigint, k string not null, date_id int not null, v int",
    key=("k", "date_id"),
    dated_by="date_id",
    identity="id",
)
DIMENSION = Table("demo", "dimension", "k string not null, date_id int, v int", ("k",))


@pytest.fixture
def source(spark):
    return lambda *values: make_df(spark, "k string, date_id int, v int", values)


def test_star_schema_is_complete_and_consistent(spark):
    columns = {
        f"{table.name}.{name}" for table in STAR_SCHEMA for name in table.schema.names
    }
    assert len({table.name for table in STAR_SCHEMA}) == 25
    for table in STAR_SCHEMA:
        assert {*table.key, *table.parents} <= set(table.schema.names)
        assert set(table.parents.values()) <= columns


def test_merge_rewrites_only_affected_month_partitions_and_preserves_ids(
    warehouse, source
):
    warehouse.load(
        FACT, source(("a", 20250131, 1), ("a", 20250201, 2), ("b", 20250201, 3))
    )
    rows_before = rows(warehouse.read(FACT), "k", "date_id", "id")
    january_files = list_table_files(warehouse, FACT, 202501)
    warehouse.load(FACT, source(("a", 20250201, None), ("c", 20250301, 4)))
    rows_after = rows(warehouse.read(FACT), "k", "date_id", "id", "v")
    assert [row[:3] for row in rows_after[:3]] == rows_before
    assert [row[3] for row in rows_after] == [1, None, 3, 4]
    assert rows_after[3][2] > max(row[2] for row in rows_before)
    assert list_table_files(warehouse, FACT, 202501) == january_files != set()


def test_single_day_upsert_reads_and_rewrites_only_that_partition(
    warehouse, source, as_if_large
):
    warehouse.load(
        FACT, source(*[(key, 20250101 + day, 0) for key in "abc" for day in range(5)])
    )
    files_before = list_table_files(warehouse, FACT)
    with plans_written() as plans:
        warehouse.load(FACT, source(("a", 20250103, 1), ("d", 20250103, 2)))
    assert set(re.findall(r"/demo/fact/load=\d+/period_id=(\d+)", "".join(plans))) == {
        "20250103"
    }
    assert {
        Path(file).parent.name
        for file in files_before ^ list_table_files(warehouse, FACT)
    } == {"period_id=20250103"}
    assert "BroadcastHashJoin" in plans[-1] and "FullOuter" not in plans[-1]
    assert rows(warehouse.read_days(FACT, [20250103]), "k", "v") == [
        ("a", 1),
        ("b", 0),
        ("c", 0),
        ("d", 2),
    ]


@pytest.mark.parametrize("scoped_by", [(), ("date_id",), ("k", "date_id")])
def test_large_merge_shuffles_target_once_and_matches_broadcast_merge(
    spark, source, configure, scoped_by
):
    existing_df = source(
        ("a", 20250101, 1), ("b", 20250101, 2), ("c", 20250101, 3), ("b", 20250102, 4)
    )
    updates_df = source(("a", 20250101, None), ("d", 20250101, 5), ("d", 20250201, 6))
    scope_df = (
        source(*[(key, 20250101, 0) for key in "abbx"]).select(*scoped_by)
        if scoped_by
        else None
    )
    results = []
    for threshold in ("10m", "-1"):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        warehouse = Warehouse.scratch(spark)
        warehouse.load(FACT, existing_df)
        with plans_written() as plans:
            warehouse.merge(FACT, warehouse.stage("new", updates_df), scope_df)
        results.append(rows(warehouse.read(FACT)))
    assert (
        results[0] == results[1]
        and len(results[1]) == {0: 6, 1: 4, 2: 5}[len(scoped_by)]
    )
    assert (
        re.search(r"Exchange (\w+)", plans[-1])[1] == "rangepartitioning"
        and "LeftAnti" not in plans[-1]
    )


def test_month_partition_over_size_limit_is_split_into_daily_partitions(
    spark, warehouse, source, configure
):
    warehouse.load(
        FACT,
        source(
            ("a", 20250101, 1),
            ("a", 20250102, 2),
            ("a", 20250201, 3),
            ("a", 20250202, 4),
        ),
    )
    configure({MONTH_BYTES_SETTING: "0"})
    warehouse.load(FACT, source(("a", 20250102, 5)))
    configure({MONTH_BYTES_SETTING: str(1 << 30)})
    warehouse.load(FACT, source(("b", 20250101, 6)))
    stored_rows = rows(spark.table(warehouse.catalog_name(FACT)), "period_id", "v")
    assert stored_rows == [
        (20250101, 1),
        (20250101, 6),
        (20250102, 5),
        (20250200, 3),
        (20250200, 4),
    ]


def test_staged_and_stored_rows_are_compressed_with_zstd(warehouse, source):
    staged_df = warehouse.load(FACT, source(("a", 20250101, 1)))
    assert {
        Path(file).suffixes[-2]
        for file in (*staged_df.inputFiles(), *list_table_files(warehouse, FACT))
    } == {".zstd"}


def test_audit_detects_violations_of_each_constraint_type(spark, warehouse):
    videos = [("v", "ch", "x" * 11), ("w", None, "en")]
    warehouse.replace(
        VIDEO_DIM,
        make_df(spark, "video_id string, channel_id string, language string", videos),
    )
    daily_rows = [("v", None), ("v", 20250101), ("v", 20250101), ("unknown", 20250102)]
    warehouse.replace(
        VIDEO_DAILY, make_df(spark, "video_id string, date_id int", daily_rows)
    )
    assert rows(
        audit_stored_tables(warehouse, find_stored_orphans(warehouse)).filter(
            "violations > 0"
        )
    ) == [
        ("video_daily", "channel_id", "not_null", 4, 4),
        ("video_daily", "date_id", "foreign_key", 4, 3),
        ("video_daily", "date_id", "not_null", 4, 1),
        ("video_daily", "video_id", "foreign_key", 4, 1),
        ("video_daily", "video_id, date_id", "unique", 4, 2),
        ("video_dim", "channel_id", "foreign_key", 2, 1),
        ("video_dim", "channel_id", "not_null", 2, 1),
        ("video_dim", "language", "length", 2, 1),
    ]


@pytest.mark.parametrize(
    "bad", [[(None, 20250101, 1)], [("a", None, 1)], [("b", 20250101, 1)] * 2]
)
def test_load_rejects_null_and_duplicate_keys(warehouse, source, bad):
    warehouse.load(FACT, source(("a", 20250101, 1)))
    with pytest.raises(InvalidSourceKeysError):
        warehouse.load(FACT, source(("a", 20250101, 2), *bad))
    assert rows(warehouse.read(FACT), "k", "v") == [("a", 1)]


@pytest.mark.parametrize("table", [FACT, DIMENSION], ids=lambda table: table.name)
@pytest.mark.parametrize("change", [Warehouse.merge, Warehouse.replace])
def test_failed_write_preserves_existing_rows(warehouse, source, table, change):
    warehouse.load(table, source(("a", 20250101, 1)))
    staged_df = warehouse.stage(
        "failing", source(("a", 20250101, 2), ("b", 20250101, 3))
    )
    with pytest.raises(Exception, match="lost"):
        change(
            warehouse,
            table,
            staged_df.withColumn("v", F.expr("if(v < 3, v, raise_error('lost'))")),
        )
    assert rows(warehouse.read(table), "k", "v") == [("a", 1)]


def test_month_partitions_are_cleared_when_all_rows_are_deleted(warehouse, source):
    warehouse.load(
        FACT,
        source(
            ("a", 20250101, 1),
            ("a", 20250201, 2),
            ("a", 20250301, 3),
            ("b", 20250301, 4),
        ),
    )
    warehouse.merge(
        FACT, source(), scope=source(("a", 20250101, 0), ("a", 20250301, 0)).drop("v")
    )
    assert rows(warehouse.read(FACT), "v") == [(2,), (4,)]
    warehouse.replace(FACT, source(("c", 20250301, 5)))
    assert rows(warehouse.read(FACT), "v") == [(5,)]
    warehouse.replace(FACT, source())
    assert warehouse.read(FACT).isEmpty()
    warehouse.load(FACT, source(("d", 20250101, 6)))
    assert rows(warehouse.read(FACT), "v") == [(6,)]


def test_uncommitted_load_is_ignored(warehouse, source):
    warehouse.load(FACT, source(("a", 20250101, 1)))
    table_path = Path(warehouse.location(FACT).removeprefix("file:"))
    (table_path / "load=2" / "period_id=20250100").mkdir(parents=True)
    assert rows(warehouse.read(FACT), "v") == [(1,)]
    assert warehouse.superseded() == []
    warehouse.load(FACT, source(("a", 20250201, 2)))
    assert rows(warehouse.read(FACT), "v") == [(1,), (2,)]


def test_cleanup_removes_only_superseded_folders_from_current_run(
    spark, warehouse, source
):
    def list_superseded_paths() -> list[str]:
        return [path.removeprefix(warehouse.root) for path in warehouse.superseded()]

    warehouse.load(FACT, source(("a", 20250101, 1), ("a", 20250201, 2)))
    first_run_df = warehouse.read(FACT)
    next_run = Warehouse(spark, warehouse.root, warehouse.name)
    for value in (3, 4):
        next_run.load(FACT, source(("a", 20250201, value)))
        assert rows(spark.table(warehouse.catalog_name(FACT)), "v") == [(1,), (value,)]
    assert len(list_superseded_paths()) == 4
    next_run.remove_own_superseded()
    assert list_superseded_paths() == [
        "/demo/fact/load=1/period_id=20250200",
        "/staging/fact/load=1",
    ]
    assert rows(first_run_df, "v") == [(1,), (2,)]
    assert rows(next_run.read_named("demo", "fact"), "v") == [(1,), (4,)]


def test_catalog_tables_are_recovered_from_existing_files(spark, tmp_path, source):
    root = str(tmp_path / "it's a warehouse")
    Warehouse(spark, root, "first_session").load(FACT, source(("a", 20250101, 1)))
    Warehouse(spark, root, "second_session").load(FACT, source(("b", 20250101, 2)))
    assert rows(spark.sql("SELECT k, month_id FROM second_session_demo.fact")) == [
        ("a", 202501),
        ("b", 202501),
    ]
    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "first_session").create(FACT)


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped_to_current_run(
    spark, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_run_df = scratch.materialize(spark.range(3), "numbers")
    paths_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(scratch, "_RUN", "next")
    monkeypatch.setattr(scratch, "_made", set())
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )
    scratch.remove_scratch(spark)
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert other_run_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
