"""Email facts: audience growth, campaign results, monthly rollups and leaderboards."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reachmart.functions.dates import date_key, parse_month
from reachmart.functions.numbers import (
    exact_ratio,
    or_zero,
    parse_count,
    parse_number,
    sum_aggregates,
    weighted_mean,
    weighted_sums,
)
from reachmart.functions.text import parse_json_object
from reachmart.operators.joins import lookup
from reachmart.operators.leaderboard import TOP_N, leaderboard
from reachmart.operators.numbering import add_row_numbers
from reachmart.operators.picking import earliest, get_latest_records
from reachmart.sources.raw import (
    RESPONSE_VERSION,
    RawTables,
    repartition_if_few_splits,
    succeeded,
)
from reachmart.warehouse.table import Table
from reachmart.warehouse.tables import CAMPAIGN_DELIVERY_RATES

# Output columns mapped to their JSON paths in a campaign report.
COUNTERS = {
    "emails_sent": "emails_sent",
    "opens_total": "opens.opens_total",
    "unique_opens": "opens.unique_opens",
    "clicks_total": "clicks.clicks_total",
    "unique_clicks": "clicks.unique_clicks",
    "bounces_hard": "bounces.hard_bounces",
    "bounces_soft": "bounces.soft_bounces",
    "unsubscribes": "unsubscribed",
    "abuse_reports": "abuse_reports",
}
RATES = {
    "open_rate": "opens.open_rate",
    "click_rate": "clicks.click_rate",
    "click_to_open_rate": "clicks.click_to_open_rate",
}
MEASURE_COLUMNS_DDL = ", ".join(
    [*(f"{name} bigint" for name in COUNTERS), *(f"{name} double" for name in RATES)]
)
RANKED_COUNTERS = ("emails_sent", "unique_opens", "unique_clicks", "unsubscribes")

CAMPAIGN_KEY = ("mailchimp_campaign_id", "user_id")
AUDIENCE_KEY = ("mailchimp_list_id", "user_id")
AUDIENCE_MONTH_KEY = ("month_start_date", "user_id", "audience_id")

# Stores the output of ``aggregate_monthly_totals``. The star schema's campaign fact holds recomputed rates,
# not the provider's.
AUDIENCE_TOTALS = Table(
    "email",
    "audience_totals",
    f"month_start_date date not null, user_id bigint not null, audience_id bigint, {MEASURE_COLUMNS_DDL}",
    key=AUDIENCE_MONTH_KEY,
    dated_by="month_start_date",
)

DELIVERY_RATE_TYPE = DecimalType(9, 6)

# Reported rates are summed exactly at 12 decimal places, and their means are ranked at 6.
_RATE_SCALE = 12
_COMPARISON_TYPE = DecimalType(26, 6)


def read_history_entries(raw: RawTables, audiences: DataFrame) -> DataFrame:
    """Explode each audience's latest growth history; ``month_start_date`` is null for an invalid month."""
    histories = get_latest_records(
        raw.successes("mail_growth_responses"), ["list_id", "user_id"], RESPONSE_VERSION
    )
    matched = histories.withColumnRenamed("list_id", "mailchimp_list_id").join(
        audiences, list(AUDIENCE_KEY)
    )
    entries = matched.select(
        *audiences.columns,
        "response_id",
        F.posexplode("body.history").alias("position", "entry"),
    )
    return entries.withColumn("month_start_date", parse_month("entry.month"))


def build_audience_growth(raw: RawTables, audiences: DataFrame) -> DataFrame:
    """Return one row per valid history entry. Missing subscriber changes default to 0; a missing total stays null."""
    change_fields = ("subscribed", "unsubscribed", "cleaned")
    subscribed, unsubscribed, cleaned = (
        or_zero(parse_count(f"entry.{name}")) for name in change_fields
    )
    counts = {
        "subscribers_total": parse_count("entry.existing"),
        "subscribers_netchange": subscribed - unsubscribed - cleaned,
        "new_subscribers": subscribed,
        "unsubscribes": unsubscribed,
        "cleaned": cleaned,
    }
    return (
        read_history_entries(raw, audiences)
        .filter(F.isnotnull("month_start_date"))
        .withColumns(counts)
        .drop("entry")
    )


def audience_monthly(raw: RawTables, audiences: DataFrame) -> DataFrame:
    count_columns = [
        "subscribers_total",
        "subscribers_netchange",
        "new_subscribers",
        "unsubscribes",
        "cleaned",
    ]
    growth = build_audience_growth(raw, audiences).select(
        *AUDIENCE_MONTH_KEY, *count_columns, "position"
    )
    growth_with_ids = add_row_numbers(
        growth, ["audience_id", "position"], "audience_monthly_id"
    )
    return growth_with_ids.select(
        "audience_monthly_id", *AUDIENCE_MONTH_KEY, *count_columns
    )


@cache
def _parse_report_metrics() -> tuple[Column, ...]:
    return (
        *[or_zero(parse_count(path)).alias(name) for name, path in COUNTERS.items()],
        *[parse_number(path).alias(name) for name, path in RATES.items()],
    )


def parse_reports(responses: DataFrame) -> DataFrame:
    """Parse successful responses containing a JSON object with an id into typed columns, keeping their version.

    Fields are first read as strings and nested objects are parsed separately, so that one malformed field
    does not affect the others.
    """
    paths = [path.partition(".") for path in (COUNTERS | RATES).values()]
    schema_ddl = ", ".join(
        f"{field} string"
        for field in dict.fromkeys(["id", *(field for field, _, _ in paths)])
    )
    nested_columns = {
        field: F.from_json(field, "map<string, string>")
        for field, separator, _ in paths
        if separator
    }
    parsed = responses.filter(succeeded()).withColumn(
        "report", parse_json_object("body", schema_ddl)
    )
    reports = (
        parsed.select("user_id", *RESPONSE_VERSION, "report.*")
        .filter(F.isnotnull("id"))
        .withColumns(nested_columns)
    )
    return reports.select(
        F.col("id").alias("mailchimp_campaign_id"),
        "user_id",
        *RESPONSE_VERSION,
        *_parse_report_metrics(),
    )


def read_reports(raw: RawTables) -> DataFrame:
    return parse_reports(repartition_if_few_splits(raw.read("mail_reports")))


def first_reports(reports: DataFrame) -> DataFrame:
    return earliest(reports, CAMPAIGN_KEY, RESPONSE_VERSION)


def with_audience_id(campaigns: DataFrame, audiences: DataFrame) -> DataFrame:
    """Add each campaign's ``audience_id``; it is null if the list is unknown."""
    return lookup(
        campaigns, audiences.select(*AUDIENCE_KEY, "audience_id"), AUDIENCE_KEY, "left"
    )


def with_results(campaigns: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each campaign to the counters and rates of its earliest report, dropping campaigns without one."""
    return campaigns.join(
        first_reports(reports).drop(*RESPONSE_VERSION), list(CAMPAIGN_KEY)
    )


def _monthly_measures() -> list[Column]:
    sums = sum_aggregates(*COUNTERS)
    return sums + [
        weighted_mean(name, "emails_sent", _RATE_SCALE).alias(name) for name in RATES
    ]


def aggregate_monthly_totals(results: DataFrame) -> DataFrame:
    """Sum counters and average rates, weighted by emails sent, per month, account and audience.

    Campaigns sent to unknown lists are grouped under a null ``audience_id``.
    """
    return results.groupBy(*AUDIENCE_MONTH_KEY).agg(*_monthly_measures())


def campaign_monthly(results: DataFrame) -> DataFrame:
    totals = aggregate_monthly_totals(results)
    order_by = ["month_start_date", "user_id", F.asc_nulls_last("audience_id")]
    return add_row_numbers(totals, order_by, "campaign_monthly_id").select(
        "campaign_monthly_id", *totals.columns
    )


def build_audience_leaderboard(results: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each account's top and bottom audiences per month.

    Rates are returned at full precision but compared at six decimal places.
    """
    ranking_rates = [
        exact_ratio(
            *weighted_sums(name, "emails_sent", _RATE_SCALE), _COMPARISON_TYPE
        ).alias(f"compared_{name}")
        for name in RATES
    ]
    metrics = {name: name for name in RANKED_COUNTERS} | {
        name: f"compared_{name}" for name in RATES
    }
    totals = results.groupBy(*AUDIENCE_MONTH_KEY).agg(
        *_monthly_measures(), *ranking_rates
    )
    totals = totals.withColumn("shown", F.array(*metrics))
    group_keys = ["month_start_date", "user_id"]
    entity_columns = ["audience_id", "shown"]
    ranks = leaderboard(
        totals, group_keys, entity_columns, metrics, top_n, _COMPARISON_TYPE
    )
    metric_index = F.array_position(F.lit(list(metrics)), F.col("metric_name")).cast(
        "int"
    )
    ranks = ranks.withColumn("metric_value", F.element_at("shown", metric_index)).drop(
        "shown"
    )
    order_by = [
        "month_start_date",
        "user_id",
        metric_index,
        F.asc_nulls_last("audience_id"),
    ]
    return add_row_numbers(ranks, order_by, "campaign_rank_monthly_id").select(
        "campaign_rank_monthly_id", *ranks.columns
    )


def with_delivery_rates(results: DataFrame) -> DataFrame:
    """Replace the provider's rates with rates computed from the counters, based on delivered (non-bounced) emails."""
    delivered = F.col("emails_sent") - F.col("bounces_hard") - F.col("bounces_soft")

    def compute_rate(numerator: str, denominator: Column) -> Column:
        return exact_ratio(
            numerator, F.when(denominator > 0, denominator), DELIVERY_RATE_TYPE
        )

    return results.withColumns(
        {
            "month_start_date_id": date_key("month_start_date"),
            "emails_delivered": delivered,
            "open_rate": compute_rate("unique_opens", delivered),
            "click_rate": compute_rate("unique_clicks", delivered),
            "click_to_open_rate": compute_rate("unique_clicks", F.col("unique_opens")),
        }
    )


def build_delivery_rates(results: DataFrame) -> DataFrame:
    """Build the campaign-level fact table from results that have surrogate ids."""
    return with_delivery_rates(results).select(*CAMPAIGN_DELIVERY_RATES.schema.names)


def campaign_rank_monthly(deliveries: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each account's top and bottom campaigns per month, across all its audiences."""
    rates = {
        "open_rate": "open_rate",
        "click_rate": "click_rate",
        "cto_rate": "click_to_open_rate",
    }
    metrics = rates | {name: name for name in RANKED_COUNTERS}
    return leaderboard(
        deliveries,
        ["month_start_date_id", "user_id"],
        ["audience_id", "campaign_id"],
        metrics,
        top_n,
    )
