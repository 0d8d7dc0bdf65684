"""Dashboard tables. Each is fully overwritten and keeps its previous data if the write fails."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import date_from_key
from reachmart.plans.email import insights
from reachmart.plans.email.facts import AUDIENCE_TOTALS
from reachmart.plans.overview import kpis
from reachmart.plans.video import summaries
from reachmart.session import run_concurrently
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import DASHBOARD, STAGING, Warehouse
from reachmart.warehouse.tables import STAR_SCHEMA


def publish_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the dashboard tables from a populated warehouse and return them keyed by name."""
    stored = {table.name: warehouse.read(table) for table in STAR_SCHEMA}
    video_tables = [
        stored[name]
        for name in (
            "video_daily",
            "calendar_dim",
            "channel_dim",
            "video_dim",
            "content_length_dim",
        )
    ]
    growth = stored["audience_monthly"].withColumns(
        {
            "month_start_date": date_from_key("month_start_date_id"),
            "position": F.col("audience_monthly_id"),
        }
    )
    email_view = insights.build_star_view(
        stored["user_dim"],
        stored["audience_dim"],
        growth,
        warehouse.read(AUDIENCE_TOTALS),
    )
    return _write_dashboard_tables(
        warehouse, summaries.star_view(*video_tables), email_view, stored
    )


def refresh_dashboard(
    raw: RawTables, warehouse: Warehouse, as_of: date, cutoff: datetime
) -> dict[str, DataFrame]:
    """Rebuild the dashboard tables directly from the raw tables, so records removed from the source are excluded."""
    (fact, *dimensions), email_view = run_concurrently(
        raw.spark,
        lambda: summaries.build_star_tables(raw, as_of),
        lambda: insights.build_star_view_from_raw(raw, cutoff),
    )
    fact = warehouse.stage("dashboard_video_days", fact)
    return _write_dashboard_tables(
        warehouse,
        summaries.star_view(fact, *dimensions),
        email_view,
        kpis.build_facts_from_raw(raw, fact, cutoff),
    )


def _write_dashboard_tables(
    warehouse: Warehouse,
    video_view: DataFrame,
    email_view: DataFrame,
    facts: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    def stage_tables(
        tables: Mapping[str, DataFrame], namespace: str, suffix: str = ""
    ) -> dict[str, DataFrame]:
        write_tasks = [
            partial(warehouse.stage, name + suffix, df, namespace)
            for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(warehouse.spark, *write_tasks), strict=True)
        )

    totals = stage_tables(kpis.compute_monthly_totals(facts), STAGING, "_totals")
    views = {
        "dashboard_kpis": kpis.build_kpi_cards(totals),
        "cross_platform_monthly": kpis.build_cross_platform_totals(totals),
        "video_star_view": video_view,
        "email_star_view": email_view,
    }
    return stage_tables(views, DASHBOARD)
