"""Named email queries. Each takes a Spark session and the folder of raw tables.

Queries that write data use a new warehouse or folder in the shared scratch space; the underlying jobs
accept a caller-provided one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.defaults import REFERENCE_TIME, EMAIL_CUTOFF
from reachmart.operators.picking import top_n_per_group
from reachmart.plans.email import dimensions, facts, insights
from reachmart.plans.email.extract import (
    PageEntries,
    extract_results_without_ids,
    extract,
    rejects,
)
from reachmart.scratch import materialize, new_scratch_path
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import QUARANTINE, Warehouse


def user_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's latest name and email address."""
    return dimensions.user_dim(RawTables(spark, folder))


def audience_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's mailing lists, with surrogate ids assigned in source order."""
    return dimensions.audience_dim(RawTables(spark, folder))


def campaign_dim(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return the campaigns sent since the cutoff, with surrogate ids assigned in source order."""
    return dimensions.campaign_dim(
        dimensions.read_sent_campaigns(RawTables(spark, folder), cutoff, with_text=True)
    )


def audience_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each list's monthly subscriber total and changes over its full history."""
    raw = RawTables(spark, folder)
    return facts.audience_monthly(raw, dimensions.audience_dim(raw))


def campaign_metrics(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each sent campaign with its month, its audience and the metrics from its earliest valid report."""
    key_columns = [
        "campaign_id",
        "user_id",
        "mailchimp_campaign_id",
        "month_start_date",
        "audience_id",
    ]
    return extract(RawTables(spark, folder), cutoff).results.select(
        *key_columns, *facts.COUNTERS, *facts.RATES
    )


def campaign_monthly(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Aggregate campaigns per month, account and audience, summing counters and weighting rates by emails sent."""
    return facts.campaign_monthly(
        extract(RawTables(spark, folder), cutoff, numbered=False).results
    )


def audience_leaderboard(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each account's top ten and bottom ten audiences per month for seven metrics."""
    return facts.build_audience_leaderboard(
        extract(RawTables(spark, folder), cutoff, numbered=False).results
    )


def campaign_delivery_rates(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each campaign's counters, with open and click rates based on delivered emails."""
    return facts.build_delivery_rates(extract(RawTables(spark, folder), cutoff).results)


def campaign_rank_monthly(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each account's top ten and bottom ten campaigns per month for seven metrics."""
    return facts.campaign_rank_monthly(campaign_delivery_rates(spark, folder, cutoff))


def latest_campaigns(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = EMAIL_CUTOFF,
    n: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Write all sent campaigns to ``output``, newest first per account, and return each account's latest ``n``."""
    order_by = [F.desc("send_time"), "mailchimp_campaign_id"]
    output = output or new_scratch_path(spark, "campaigns")
    campaigns = campaign_dim(spark, folder, cutoff)
    campaigns.orderBy("user_id", *order_by).write.parquet(output)
    preview = top_n_per_group(
        spark.read.schema(campaigns.schema).parquet(output), ["user_id"], order_by, n
    )
    return preview.select(
        "user_id",
        "place",
        "mailchimp_campaign_id",
        "status",
        "send_time",
        "campaign_name",
    )


def email_rejects(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Quarantine invalid list, campaign and history entries, and return them with the rejection reason."""
    raw = RawTables(spark, folder)
    entries = PageEntries(
        dimensions.read_list_entries(raw), dimensions.campaign_entries(raw)
    )
    rejected = rejects(raw, entries, cutoff, facts.read_reports(raw))
    return Warehouse.scratch(spark).stage(
        "rejected_email_entries", rejected, QUARANTINE
    )


def email_star_view(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each audience's monthly growth and campaign results, with account and audience names.

    The result is also registered as the temporary view ``email_star_view``.
    """
    view = insights.build_star_view_from_raw(RawTables(spark, folder), cutoff)
    view.createOrReplaceTempView("email_star_view")
    return view


def send_time_performance(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each account's open and click rates by the UTC weekday and hour of sending."""
    return insights.compute_send_time_performance(
        facts.with_delivery_rates(
            extract_results_without_ids(RawTables(spark, folder), cutoff)
        )
    )


def approx_rate_benchmarks(
    spark: SparkSession, folder: str, cutoff: datetime = EMAIL_CUTOFF
) -> DataFrame:
    """Return each campaign's open and click rate percentiles for its month, across all accounts, to within 0.01."""
    rate_columns = ["open_rate", "click_rate"]
    deliveries = campaign_delivery_rates(spark, folder, cutoff)
    campaign_rates = deliveries.select(
        "campaign_id", "user_id", "month_start_date_id", *rate_columns
    )
    return insights.compute_rate_benchmarks(
        materialize(campaign_rates, "rates").dropna(subset=rate_columns)
    )
