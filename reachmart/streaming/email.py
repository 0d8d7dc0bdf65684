"""Streaming job for email campaign reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.operators.joins import lookup
from reachmart.plans.email import dimensions, facts
from reachmart.session import run_concurrently
from reachmart.sources.raw import RawTables, create_empty_table
from reachmart.streaming.job import StreamJob
from reachmart.warehouse.memory import Memory
from reachmart.warehouse.store import DASHBOARD, STATE, Warehouse
from reachmart.warehouse.table import Table

EMAIL_MONTHLY = replace(
    facts.AUDIENCE_TOTALS, namespace=DASHBOARD, name="email_monthly"
)

# Each campaign's month, user and audience as of the previous run.
_CAMPAIGN_STATE = Table(
    STATE,
    "placed_campaigns",
    "mailchimp_campaign_id string, month_start_date date, user_id bigint, audience_id bigint",
    key=facts.CAMPAIGN_KEY,
)


class EmailMonthly(StreamJob):
    """Incrementally update the monthly rollup using each campaign's earliest report, even if it arrives late.

    Report state is partitioned by campaign month, which is null until the campaign's month is known.
    """

    name = "email_monthly"
    source = "mail_reports"
    target = EMAIL_MONTHLY

    def __init__(self, raw: RawTables, warehouse: Warehouse, cutoff: datetime):
        super().__init__(warehouse)
        self.raw = raw
        self.cutoff = cutoff
        self.campaigns = warehouse.read(_CAMPAIGN_STATE)
        schema = self._placed(
            facts.parse_reports(create_empty_table(self.spark, self.source))
        ).schema
        self.reports = Memory(
            warehouse,
            self.name,
            schema,
            facts.first_reports,
            dated_by="month_start_date",
        )

    def prepare(self) -> None:
        """Reload audiences and campaigns, and recompute the months affected by new, reassigned or re-keyed ones."""
        super().prepare()
        campaigns, audiences = run_concurrently(
            self.spark,
            lambda: dimensions.read_sent_campaigns(
                self.raw, self.cutoff, numbered=False
            ),
            lambda: dimensions.audience_dim(self.raw),
        )
        campaign_state = _CAMPAIGN_STATE.conform(
            facts.with_audience_id(campaigns, audiences)
        )
        self.campaigns = self.warehouse.stage(_CAMPAIGN_STATE.name, campaign_state)
        if not self.reports.is_empty():
            combined_state = self.campaigns.unionByName(
                self.warehouse.read(_CAMPAIGN_STATE)
            )
            if months := self.target.days_of(
                combined_state.groupBy(*combined_state.columns)
                .count()
                .filter("count = 1")
            ):
                self.warehouse.rewrite(self.reports.table, months | {0}, self._placed)
                self._roll_up(months)
        self.warehouse.replace(_CAMPAIGN_STATE, self.campaigns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = self._placed(facts.first_reports(facts.parse_reports(batch_df)))
        self._roll_up(
            self.reports.absorb(
                self.warehouse.stage(f"{self.name}_arrived", reports, STATE),
                reduced=True,
            )
        )

    def _placed(self, reports: DataFrame) -> DataFrame:
        return lookup(
            reports.drop("month_start_date", "audience_id"),
            self.campaigns,
            facts.CAMPAIGN_KEY,
            "left",
        )

    def _roll_up(self, months: set[int]) -> None:
        matched_reports = self.reports.read(months).filter(
            F.isnotnull("month_start_date")
        )
        self.warehouse.replace_days(
            self.target, facts.aggregate_monthly_totals(matched_reports), months - {0}
        )
