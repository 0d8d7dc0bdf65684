"""Named cross-platform queries. Each takes a SparkSession and the raw table directory."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.defaults import AS_OF, REFERENCE_TIME, EMAIL_CUTOFF, SECOND_LOAD_FROM
from reachmart.operators.audits import union_all
from reachmart.plans.overview import audits, kpis
from reachmart.plans.overview.dashboard import refresh_dashboard
from reachmart.plans.video import daily, facts
from reachmart.scratch import materialize, new_scratch_path
from reachmart.session import run_concurrently
from reachmart.sources.database import Database
from reachmart.sources.raw import RawTables
from reachmart.warehouse import tables
from reachmart.warehouse.store import Warehouse


def _read_star_schema(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the star schema tables, keyed by the corresponding query name if there is one, otherwise by table name."""
    query_names = {
        tables.VIDEO_DAILY: "video_backfill",
        tables.CHANNEL_DAILY: "videos_published_daily",
    }
    return {
        query_names.get(table, table.name): warehouse.read(table)
        for table in tables.STAR_SCHEMA
    }


def constraint_audit(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Count the incoming rows that would violate each key, not-null, length and precision constraint on load."""
    return audits.count_incoming_violations(RawTables(spark, folder), cutoff)


def orphan_audit(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    cutoff: datetime = EMAIL_CUTOFF,
) -> DataFrame:
    """Find fact foreign keys with no matching dimension row before a load. Returns no rows for valid data."""
    return audits.find_incoming_orphans(RawTables(spark, folder), as_of, cutoff)


def cross_platform_monthly(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return monthly exposures, engagements and audience growth per account, comparable across platforms."""
    raw = RawTables(spark, folder)
    video_daily_df = daily.with_date_id(
        daily.read_catalogued_days(raw, ["core", "engagement"])
    )
    return kpis.build_cross_platform_totals(
        kpis.compute_monthly_totals(
            kpis.build_facts_from_raw(raw, video_daily_df, cutoff)
        )
    )


def dashboard_kpis(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    cutoff: datetime = EMAIL_CUTOFF,
) -> DataFrame:
    """Return the dashboard KPI cards: monthly totals and rates per account and platform, with their changes."""
    raw = RawTables(spark, folder)
    return kpis.build_kpi_cards(
        kpis.compute_monthly_totals(
            kpis.build_facts_from_raw(
                raw, facts.build_backfill_rows(raw, as_of), cutoff
            )
        )
    )
