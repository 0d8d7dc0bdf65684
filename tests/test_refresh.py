"""Tests for refreshing an existing warehouse, dashboard and database, using synthetic data."""

from __future__ import annotations

import pytest
from reachmart.plans.video.facts import REJECTED_VIDEO_DAYS
from reachmart.warehouse import tables
from reachmart.warehouse.store import DASHBOARD, Warehouse
from tests.compare import rows


def test_dashboard_table_survives_failed_refresh_and_keeps_schema_when_empty(
    spark, warehouse
):
    reader_warehouse = Warehouse(spark.newSession(), warehouse.root, "another_process")
    warehouse.stage("cards", spark.range(2), DASHBOARD)
    with pytest.raises(Exception, match="lost"):
        warehouse.stage(
            "cards",
            spark.range(3).selectExpr("if(id < 2, id, raise_error('lost')) AS id"),
            DASHBOARD,
        )
    assert rows(reader_warehouse.read_named(DASHBOARD, "cards")) == [(0,), (1,)]
    warehouse.stage("cards", spark.range(0), DASHBOARD)
    assert rows(reader_warehouse.read_named(DASHBOARD, "cards"), "id") == []
