from __future__ import annotations

import uuid

import pytest

from reachmart import cli
from reachmart.sources.database import URL_SETTING, Database
from reachmart.warehouse import tables
from reachmart.warehouse.store import Warehouse
from tests.compare import assert_tables_equal, rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"cli_{uuid.uuid4().hex}")


@pytest.fixture
def run(spark, scrambled_folder, warehouse):
    """Return a CLI runner that expands the RAW and WAREHOUSE placeholders to the --raw and --warehouse options."""
    options = {
        "RAW": f"--raw={scrambled_folder}",
        "WAREHOUSE": f"--warehouse={warehouse.root}",
    }

    def run_command(command: str) -> None:
        args = [options.get(arg, arg) for arg in command.split()]
        cli.run(spark, cli.parse_args(["--name", warehouse.name, *args]))

    return run_command


def test_builds_and_publishes_a_single_platform(spark, run, warehouse, configure):
    run("build RAW WAREHOUSE --platforms outreach")
    populated_tables = {
        table for table in tables.STAR_SCHEMA if warehouse.periods(table)
    }
    assert populated_tables == {
        tables.CALENDAR_DIM,
        *(table for table in tables.STAR_SCHEMA if table.namespace == "outreach"),
    }
    database = Database.embedded(spark)
    configure({URL_SETTING: database.url})
    run("publish outreach WAREHOUSE")
    rank_table = tables.OUTREACH_CAMPAIGN_RANK_WEEKLY
    warehouse.replace(rank_table, warehouse.read(rank_table).filter("rank_desc = 1"))
    run(f"publish {rank_table.name} WAREHOUSE")
    for table in (
        tables.OUTREACH_CAMPAIGN_DIM,
        tables.OUTREACH_CAMPAIGN_DAILY,
        rank_table,
    ):
        assert_tables_equal(database.read(table), warehouse.read(table))


def test_query_accepts_date_arguments_and_writes_output(spark, run, tmp_path):
    run(f"--output {tmp_path}/windows query backfill_range RAW --as-of 2025-05-01")
    assert set(
        rows(spark.read.parquet(f"{tmp_path}/windows").selectExpr("string(window_end)"))
    ) == {("2025-05-01",)}


@pytest.mark.parametrize(
    "line",
    [
        "email-export RAW --export x --cutoff someday",
        "backfill RAW",
        "query unknown RAW",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
