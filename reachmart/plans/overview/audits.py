"""Data quality audits for incoming data and stored warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.numbers import sum_columns
from reachmart.operators.audits import Check, count_violations, find_orphans, union_all
from reachmart.plans.calendar import build_calendar_between
from reachmart.plans.email import dimensions as email_dimensions
from reachmart.plans.email import facts as email_facts
from reachmart.plans.email.extract import extract
from reachmart.plans.social import facts as social
from reachmart.plans.social.dimensions import linkedin_accounts
from reachmart.plans.video import catalogue, daily, windows
from reachmart.plans.video.reports import BULK
from reachmart.scratch import materialize
from reachmart.session import run_concurrently
from reachmart.sources.raw import RawTables
from reachmart.warehouse import tables
from reachmart.warehouse.store import Warehouse
from reachmart.warehouse.table import Table

# Constraints that can be violated by source data, as opposed to pipeline bugs.
INCOMING_CHECKS = {
    "channel_dim": (
        tables.CHANNEL_DIM,
        {
            "unique": ["channel_id"],
            "length": ["channel_name", "country", "custom_url", "banner_url"],
        },
    ),
    "video_dim": (
        tables.VIDEO_DIM,
        {
            "unique": ["video_id"],
            "not_null": ["channel_id"],
            "length": ["language", "privacy_status", "thumbnail_url"],
        },
    ),
    "video_daily_per_video": (
        tables.VIDEO_DAILY,
        {"precision": ["watch_time_hours", "avg_view_duration", "retention_rate"]},
    ),
    "audience_dim": (
        tables.AUDIENCE_DIM,
        {"unique": ["mailchimp_list_id"], "length": ["audience_name"]},
    ),
    "campaign_dim": (
        tables.CAMPAIGN_DIM,
        {
            "unique": ["mailchimp_campaign_id"],
            "length": [
                "campaign_name",
                "campaign_type",
                "subject_line",
                "from_name",
                "reply_to",
                "archive_url",
            ],
        },
    ),
    "campaign_monthly": (tables.CAMPAIGN_DELIVERY_RATES, {"not_null": ["audience_id"]}),
}


def count_incoming_violations(raw: RawTables, email_cutoff: datetime) -> DataFrame:
    """Count ``INCOMING_CHECKS`` violations in the rows a load would write, using the target tables' declared limits."""
    (audiences, campaigns, results), video_days = run_concurrently(
        raw.spark,
        lambda: extract(raw, email_cutoff, numbered=False, with_text=True),
        lambda: daily.read_catalogued_days(raw, ["core"]),
    )
    incoming = {
        "channel_dim": catalogue.channel_dim(raw),
        "video_dim": catalogue.video_dim(
            raw, ["language", "privacy_status", "thumbnail_url"]
        ),
        "video_daily_per_video": video_days,
        "audience_dim": audiences,
        "campaign_dim": campaigns,
        "campaign_monthly": email_facts.aggregate_monthly_totals(results),
    }
    return union_all(
        count_violations(
            name,
            incoming[name],
            [
                c
                for c in table.checks()
                if c.columns[0] in columns_by_rule.get(c.rule, ())
            ],
        )
        for name, (table, columns_by_rule) in INCOMING_CHECKS.items()
    )


def find_incoming_orphans(
    raw: RawTables, as_of: date, email_cutoff: datetime
) -> DataFrame:
    """Find orphaned foreign keys in facts whose sources are fetched independently of their dimensions."""
    videos, video_days, channel_days, (audiences, _, results) = run_concurrently(
        raw.spark,
        lambda: materialize(catalogue.video_dim(raw, ["publish_date"]), "videos"),
        lambda: daily.read_video_days(raw, BULK, ["core"]),
        lambda: daily.reported_channel_days(raw),
        lambda: extract(raw, email_cutoff, numbered=False),
    )
    channels = catalogue.channel_dim(raw)
    pages = social.facebook_page_daily(raw)
    parents = {
        "video": videos.select("video_id"),
        "channel": channels.select("channel_id"),
        "day": windows.build_covering_calendar(
            windows.plan_windows(channels, videos, as_of, by_month=False)
        ).select("date"),
        "user": email_dimensions.user_dim(raw).select("user_id"),
        "email day": build_calendar_between(
            raw.spark, email_cutoff.date(), as_of
        ).select("date"),
        "account": linkedin_accounts(raw).select("external_account_id"),
        "page": pages.select("page_id"),
    }
    monthly_foreign_keys = {"user_id": "user", "month_start_date": "email day"}
    children = {
        "video_daily_bulk": (
            video_days,
            {"video_id": "video", "channel_id": "channel", "date": "day"},
        ),
        "channel_daily_metrics": (
            channel_days,
            {"channel_id": "channel", "date": "day"},
        ),
        "audience_monthly": (
            email_facts.build_audience_growth(raw, audiences),
            monthly_foreign_keys,
        ),
        "campaign_monthly": (
            email_facts.aggregate_monthly_totals(results),
            monthly_foreign_keys,
        ),
        "linkedin_post_daily": (
            social.linkedin_post_daily(raw),
            {"external_account_id": "account"},
        ),
        "facebook_page_daily": (pages, {"user_id": "user"}),
        "facebook_post_daily": (
            social.facebook_post_daily(raw),
            {"user_id": "user", "page_id": "page"},
        ),
    }
    return find_orphans(children, parents)


def audit_stored_tables(warehouse: Warehouse, orphans: DataFrame) -> DataFrame:
    """Check every declared constraint on the stored tables.

    Foreign key violations are aggregated from ``orphans``, the output of ``find_stored_orphans``.
    """

    def audit_table(table: Table) -> DataFrame:
        fk_checks = [Check("foreign_key", (column,)) for column in table.parents]
        return materialize(
            count_violations(
                table.name, warehouse.read(table), [*table.checks(), *fk_checks]
            ),
            "audit",
        )

    findings = union_all(
        run_concurrently(
            warehouse.spark,
            *[partial(audit_table, table) for table in tables.STAR_SCHEMA],
        )
    )
    orphan_counts = orphans.groupBy(
        F.col("child").alias("table_name"),
        "column_name",
        F.lit("foreign_key").alias("rule"),
    )
    orphan_counts = orphan_counts.agg(F.sum("child_rows").alias("orphaned"))
    findings = findings.join(
        orphan_counts, ["table_name", "column_name", "rule"], "left"
    )
    return findings.withColumn(
        "violations", sum_columns("violations", "orphaned")
    ).drop("orphaned")


def find_stored_orphans(
    warehouse: Warehouse, audited_tables: Sequence[Table] = tables.STAR_SCHEMA
) -> DataFrame:
    """Find orphaned values for every declared foreign key in the stored tables."""
    stored = {table.name: warehouse.read(table) for table in tables.STAR_SCHEMA}
    targets = {
        target: target.split(".")
        for table in audited_tables
        for target in table.parents.values()
    }
    parents = {
        target: stored[table].select(column)
        for target, (table, column) in targets.items()
    }
    children = {
        table.name: (stored[table.name], table.parents)
        for table in audited_tables
        if table.parents
    }
    return find_orphans(children, parents)
