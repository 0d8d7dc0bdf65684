"""Email reporting views for dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.dates import to_utc_wall_clock
from reachmart.operators.joins import lookup
from reachmart.operators.picking import get_latest_records
from reachmart.plans.email.dimensions import user_dim
from reachmart.plans.email.extract import extract
from reachmart.plans.email.facts import (
    AUDIENCE_MONTH_KEY,
    build_audience_growth,
    aggregate_monthly_totals,
)
from reachmart.sources.raw import RawTables

# Number of quantile buckets for each month's rates. Including the approximation error of
# 1 / BENCHMARK_ACCURACY, the total percentile error is below 0.01.
BENCHMARK_STEPS = 125
BENCHMARK_ACCURACY = 10_000


def build_star_view(
    users: DataFrame, audiences: DataFrame, growth: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join audience growth to campaign totals. Each side has one row per audience and month, so there is no fan-out."""
    join_keys = list(AUDIENCE_MONTH_KEY)
    growth_columns = ["subscribers_total", "subscribers_netchange"]
    campaign_columns = [
        "emails_sent",
        "unique_opens",
        "unique_clicks",
        "campaign_unsubscribes",
        "open_rate",
        "click_rate",
    ]
    growth = get_latest_records(growth, join_keys, ["position"]).select(
        *join_keys, *growth_columns
    )
    totals = totals.withColumnRenamed("unsubscribes", "campaign_unsubscribes").select(
        *join_keys, *campaign_columns
    )
    joined = lookup(
        growth.join(totals, join_keys, "full_outer"),
        users.select("user_id", "user_name"),
        ["user_id"],
        "left",
    )
    audience_columns = ["mailchimp_list_id", "audience_name"]
    joined = lookup(
        joined,
        audiences.select("audience_id", *audience_columns),
        ["audience_id"],
        "left",
    )
    return joined.select(
        *join_keys, "user_name", *audience_columns, *growth_columns, *campaign_columns
    )


def build_star_view_from_raw(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Build the email star view directly from the raw tables."""
    audiences, _, results = extract(raw, cutoff, numbered=False)
    return build_star_view(
        user_dim(raw),
        audiences,
        build_audience_growth(raw, audiences),
        aggregate_monthly_totals(results),
    )


def compute_send_time_performance(deliveries: DataFrame) -> DataFrame:
    """Compute open and click rates per account, UTC weekday and hour, plus open rate lift over the account average."""
    send_time_utc = to_utc_wall_clock("send_time")
    hourly_totals = (
        deliveries.filter(F.col("emails_delivered") > 0)
        .groupBy(
            "user_id",
            (F.weekday(send_time_utc) + 1).alias("day_of_week"),
            F.hour(send_time_utc).alias("send_hour"),
        )
        .agg(
            F.count("*").alias("campaigns"),
            *[
                F.sum(name).alias(name)
                for name in ("emails_delivered", "unique_opens", "unique_clicks")
            ],
        )
    )
    account_window = Window.partitionBy("user_id")
    open_rate = F.col("unique_opens") / F.col("emails_delivered")
    baseline_open_rate = F.sum("unique_opens").over(account_window) / F.sum(
        "emails_delivered"
    ).over(account_window)
    rates = {
        "open_rate": open_rate,
        "click_rate": F.col("unique_clicks") / F.col("emails_delivered"),
        "open_lift": F.try_divide(open_rate, baseline_open_rate),
    }
    return hourly_totals.withColumns(rates).drop("unique_opens", "unique_clicks")


def compute_rate_benchmarks(campaign_rates: DataFrame) -> DataFrame:
    """Add open and click rate percentiles: the fraction of the month's campaigns at or below each campaign's rate.

    A month has too many campaigns to sort in one task, so approximate quantiles are computed instead and
    broadcast as one row per calendar month. ``campaign_rates`` is read twice.
    """
    probabilities = [step / BENCHMARK_STEPS for step in range(1, BENCHMARK_STEPS + 1)]
    probabilities = F.expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    rates = {
        metric: F.col(f"{metric}_rate").cast("double") for metric in ("open", "click")
    }
    monthly_quantiles = campaign_rates.groupBy("month_start_date_id").agg(
        F.count("*").alias("peers"),
        *[
            F.percentile_approx(rate, probabilities, BENCHMARK_ACCURACY).alias(
                f"{metric}_cuts"
            )
            for metric, rate in rates.items()
        ],
    )

    def compute_percentile(metric: str) -> Column:
        quantiles_at_or_below = F.filter(
            f"{metric}_cuts", lambda quantile: quantile <= F.col(metric)
        )
        return (F.size(quantiles_at_or_below) / BENCHMARK_STEPS).alias(
            f"{metric}_percentile"
        )

    joined = campaign_rates.withColumns(rates).join(
        F.broadcast(monthly_quantiles), "month_start_date_id"
    )
    return joined.select(
        *campaign_rates.columns, "peers", *map(compute_percentile, rates)
    )
