"""Monthly KPIs per account across all five platforms."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.functions.dates import date_key, date_from_key, month_start
from reachmart.functions.numbers import or_zero, sum_aggregates
from reachmart.functions.text import as_column
from reachmart.operators.audits import union_all
from reachmart.operators.joins import lookup
from reachmart.plans.email import dimensions as email_dimensions
from reachmart.plans.email import facts as email_facts
from reachmart.plans.email.extract import extract_results_without_ids
from reachmart.plans.outreach import campaigns as outreach
from reachmart.plans.social import facts as social
from reachmart.plans.video import catalogue, daily
from reachmart.sources.raw import RawTables

# Each platform's source columns for exposures, engagements and audience change.
COMPARABLE_TOTALS = {
    "video": ("views", "engagements", "subscribers_net_change"),
    "email": ("emails_sent", "unique_clicks", "subscribers_net_change"),
    "linkedin": ("impressions", "engagements", "followers_net_change"),
    "facebook": ("impressions", "engagements", "followers_net_change"),
    "outreach": ("messages_sent", "messages_responded", "invites_accepted"),
}

# Each platform's rates, as (numerator, denominator) pairs of monthly totals.
_POST_RATES = {
    "engagement_rate": ("engagements", "impressions"),
    "click_rate": ("clicks", "impressions"),
}
KPI_RATES = {
    "video": {
        "engagement_rate": ("engagements", "views"),
        "hours_per_view": ("watch_time_hours", "views"),
    },
    "email": {
        "delivery_rate": ("emails_delivered", "emails_sent"),
        "open_rate": ("unique_opens", "emails_delivered"),
        "click_rate": ("unique_clicks", "emails_delivered"),
        "click_to_open_rate": ("unique_clicks", "unique_opens"),
        "unsubscribe_rate": ("unsubscribes", "emails_delivered"),
    },
    "linkedin": _POST_RATES,
    "facebook": _POST_RATES,
    "outreach": outreach.RATES,
}

ACCOUNT_MONTH_KEY = ("user_id", "month_start_date")


def build_facts_from_raw(
    raw: RawTables, video_days: DataFrame, email_cutoff: datetime
) -> dict[str, DataFrame]:
    """Build the inputs to ``compute_monthly_totals`` directly from the raw tables, without surrogate ids."""
    growth = email_facts.build_audience_growth(
        raw, email_dimensions.audience_keys(email_dimensions.read_list_entries(raw))
    )
    return {
        "channel_dim": catalogue.channel_dim(raw),
        "video_daily": video_days,
        "channel_daily": daily.with_date_id(daily.reported_channel_days(raw)),
        "campaign_delivery_rates": email_facts.with_delivery_rates(
            extract_results_without_ids(raw, email_cutoff)
        ),
        "audience_monthly": growth.withColumn(
            "month_start_date_id", date_key("month_start_date")
        ),
        "linkedin_post_daily": social.linkedin_post_daily(raw),
        "linkedin_account_daily": social.linkedin_account_daily(raw),
        "facebook_post_daily": social.facebook_post_daily(raw),
        "facebook_page_daily": social.facebook_page_daily(raw),
        "outreach_campaign_daily": outreach.campaign_daily(raw),
    }


def _sum_by_account_month(
    fact: DataFrame,
    *columns: str,
    owner: str = "user_id",
    **aliased_columns: Column | str,
) -> DataFrame:
    date_column = "date_id" if "date_id" in fact.columns else "month_start_date_id"
    measures = {name: name for name in columns} | aliased_columns
    grouped = fact.groupBy(
        owner, month_start(date_from_key(date_column)).alias("month_start_date")
    )
    return grouped.agg(
        *[F.sum(as_column(measure)).alias(name) for name, measure in measures.items()]
    )


def compute_monthly_totals(facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Sum each platform's additive measures by account and month. ``facts`` is keyed by warehouse table name.

    Each fact is aggregated before joining, which avoids fan-out and keeps a large account's detail rows
    out of the joins. A measure is null in a month for which its fact has no value.
    """

    def join_totals(
        left: DataFrame, right: DataFrame, owner: str = "user_id"
    ) -> DataFrame:
        return left.join(right, [owner, "month_start_date"], "full_outer")

    def aggregate_posts(fact: DataFrame, prefix: str) -> DataFrame:
        measures = {
            name: f"{prefix}{name}" for name in ("impressions", "reach", "clicks")
        }
        return _sum_by_account_month(
            fact, **measures, engagements=f"{prefix}engagements_total"
        )

    watch_hours = F.col("watch_time_hours").cast("decimal(14,2)")
    channel_totals = join_totals(
        _sum_by_account_month(
            facts["video_daily"],
            "views",
            "impressions",
            owner="channel_id",
            engagements="engagements_total",
            watch_time_hours=watch_hours,
        ),
        _sum_by_account_month(
            facts["channel_daily"],
            owner="channel_id",
            subscribers_net_change="channel_subscribers_net_change",
        ),
        "channel_id",
    )
    totals_with_user_id = lookup(
        channel_totals,
        facts["channel_dim"].select("channel_id", "user_id"),
        ["channel_id"],
    )
    email_counters = [
        "emails_sent",
        "emails_delivered",
        "unique_opens",
        "unique_clicks",
        "unsubscribes",
    ]
    return {
        "video": totals_with_user_id.groupBy(*ACCOUNT_MONTH_KEY).agg(
            *sum_aggregates(*channel_totals.columns[2:])
        ),
        "email": join_totals(
            _sum_by_account_month(
                facts["campaign_delivery_rates"], *email_counters, campaigns=F.lit(1)
            ),
            _sum_by_account_month(
                facts["audience_monthly"],
                subscribers_net_change="subscribers_netchange",
            ),
        ),
        "linkedin": join_totals(
            aggregate_posts(facts["linkedin_post_daily"], ""),
            _sum_by_account_month(
                facts["linkedin_account_daily"], "profile_views", "followers_net_change"
            ),
        ),
        "facebook": join_totals(
            aggregate_posts(facts["facebook_post_daily"], "post_"),
            _sum_by_account_month(
                facts["facebook_page_daily"],
                "profile_views",
                followers_net_change="page_followers_netchange",
            ),
        ),
        "outreach": _sum_by_account_month(
            facts["outreach_campaign_daily"], *outreach.COUNTERS
        ),
    }


def _previous_month_value(column: str, *partition_keys: str) -> Column:
    """Return the previous calendar month's value within each partition, or null if that month has no row."""
    window = Window.partitionBy(*partition_keys).orderBy("month_start_date")
    is_consecutive = F.lag("month_start_date").over(window) == F.add_months(
        "month_start_date", -1
    )
    return F.when(is_consecutive, F.lag(column).over(window))


def build_cross_platform_totals(totals: Mapping[str, DataFrame]) -> DataFrame:
    """Union every platform's three ``COMPARABLE_TOTALS`` under common column names."""
    output_columns = ("exposures", "engagements", "audience_change")
    combined_totals = union_all(
        totals[platform].select(
            "user_id",
            F.lit(platform).alias("platform"),
            "month_start_date",
            *[
                or_zero(measure).alias(name)
                for name, measure in zip(output_columns, measures, strict=True)
            ],
        )
        for platform, measures in COMPARABLE_TOTALS.items()
    )
    return combined_totals.withColumns(
        {
            "engagement_rate": F.try_divide("engagements", "exposures"),
            "previous_exposures": _previous_month_value(
                "exposures", "user_id", "platform"
            ),
        }
    )


def build_kpi_cards(totals: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per account, platform, month and ``kpi`` with a non-null value, plus month-over-month change."""

    def unpivot_kpis(platform: str, df: DataFrame) -> DataFrame:
        values = {
            name: F.col(name).cast("double")
            for name in df.columns
            if name not in ACCOUNT_MONTH_KEY
        }
        for name, (numerator, denominator) in KPI_RATES[platform].items():
            values[name] = F.try_divide(values[numerator], values[denominator])
        kpi_map = F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
        return df.select(
            "user_id",
            F.lit(platform).alias("platform"),
            "month_start_date",
            F.explode(kpi_map).alias("kpi", "value"),
        )

    kpis = union_all(
        unpivot_kpis(platform, df) for platform, df in totals.items()
    ).filter(F.isnotnull("value"))
    kpis_with_previous = kpis.withColumn(
        "previous_value", _previous_month_value("value", "user_id", "platform", "kpi")
    )
    relative_change = F.try_divide(
        F.col("value") - F.col("previous_value"), F.abs("previous_value")
    )
    return kpis_with_previous.withColumn("change", relative_change)
