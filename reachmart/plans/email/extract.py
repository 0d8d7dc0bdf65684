"""Extract the dimensions and campaign results from which all email facts are derived."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.text import is_non_empty
from reachmart.operators.audits import union_all
from reachmart.operators.joins import lookup
from reachmart.plans.email import dimensions, facts
from reachmart.scratch import materialize
from reachmart.session import run_concurrently
from reachmart.sources.raw import RawTables


class EmailExtract(NamedTuple):
    audiences: DataFrame
    campaigns: DataFrame
    results: DataFrame


class PageEntries(NamedTuple):
    """All entries on the latest list and campaign pages, including invalid ones."""

    lists: DataFrame
    campaigns: DataFrame


def extract(
    raw: RawTables, cutoff: datetime, numbered: bool = True, with_text: bool = False
) -> EmailExtract:
    """Assign surrogate ids to audiences and campaigns, and join the campaigns to their reports and audiences.

    Audience-level queries need neither campaign ids (``numbered``) nor text fields, and are cheaper without them.
    """
    audiences, campaigns, reports = run_concurrently(
        raw.spark,
        lambda: dimensions.audience_dim(raw),
        lambda: dimensions.read_sent_campaigns(raw, cutoff, numbered, with_text),
        lambda: facts.read_reports(raw),
    )
    return _build_extract(audiences, campaigns, reports)


def extract_with_entries(
    raw: RawTables, cutoff: datetime
) -> tuple[EmailExtract, PageEntries]:
    """Return an extract with ids and text fields, plus its source entries, processing the pages only once."""

    def read_campaigns() -> tuple[DataFrame, DataFrame]:
        entries = materialize(
            dimensions.campaign_entries(raw, with_text=True), "campaign-entries"
        )
        return entries, dimensions.to_sent_campaigns(entries, cutoff)

    lists, (entries, campaigns), reports = run_concurrently(
        raw.spark,
        lambda: dimensions.build_lists_with_ids(raw),
        read_campaigns,
        lambda: facts.read_reports(raw),
    )
    return _build_extract(
        dimensions.to_audiences(lists), campaigns, reports
    ), PageEntries(lists, entries)


def _build_extract(
    audiences: DataFrame, campaigns: DataFrame, reports: DataFrame
) -> EmailExtract:
    return EmailExtract(
        audiences,
        campaigns,
        facts.with_audience_id(facts.with_results(campaigns, reports), audiences),
    )


def extract_results_without_ids(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Return campaign results without surrogate ids, for account-level queries."""
    campaigns = dimensions.read_sent_campaigns(raw, cutoff, numbered=False)
    return facts.with_results(campaigns, facts.read_reports(raw))


def rejects(
    raw: RawTables, page_entries: PageEntries, cutoff: datetime, report_keys: DataFrame
) -> DataFrame:
    """Return every entry rejected by an extract, with the first applicable reason.

    ``report_keys`` holds the keys of the campaigns that have a valid report. Unsent campaigns and those
    sent before the cutoff are out of scope rather than rejected.
    """

    def select_rejects(source: str, entries: DataFrame, reason: Column) -> DataFrame:
        position = (F.col("position") + 1).alias("position")
        df = entries.select(
            F.lit(source).alias("source"),
            "response_id",
            position,
            "user_id",
            reason.alias("reason"),
        )
        return df.filter(F.isnotnull("reason"))

    sort_key = F.struct("page_offset", "position")
    id_error = F.when(~is_non_empty("id"), "missing_id").when(
        sort_key < F.col("last"), "repeated_id"
    )

    def with_last_position(entries: DataFrame) -> DataFrame:
        return lookup(
            entries,
            entries.groupBy("id", "user_id").agg(F.max(sort_key).alias("last")),
            ["id", "user_id"],
        )

    lists, campaigns = page_entries
    report_keys = report_keys.select(
        F.col("mailchimp_campaign_id").alias("id"),
        "user_id",
        F.lit(True).alias("reported"),
    )
    in_scope = with_last_position(campaigns.filter(dimensions.is_sent_since(cutoff)))
    in_scope = lookup(in_scope, report_keys.distinct(), ["id", "user_id"], "left")
    history = facts.read_history_entries(raw, dimensions.audience_keys(lists))
    return union_all(
        [
            select_rejects("lists", with_last_position(lists), id_error),
            select_rejects(
                "campaigns",
                campaigns,
                F.when(dimensions.is_sent() & F.isnull("send_time"), "bad_send_time"),
            ),
            select_rejects(
                "campaigns", in_scope, id_error.when(F.isnull("reported"), "no_report")
            ),
            select_rejects(
                "history", history, F.when(F.isnull("month_start_date"), "bad_month")
            ),
        ]
    )
