"""Completeness and consistency checks for ingested video data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import month_start
from reachmart.functions.numbers import to_count, array_size_or_zero, or_zero
from reachmart.functions.text import empty_as_null, is_non_empty
from reachmart.operators.graphs import traverse_chains
from reachmart.operators.joins import lookup
from reachmart.operators.picking import get_latest_records
from reachmart.plans.video import reports
from reachmart.scratch import materialize
from reachmart.sources.raw import RESPONSE_VERSION, RawTables, succeeded

# HTTP status the API returns when a metric family is not supported for a channel.
HTTP_UNSUPPORTED = 400

# Measures compared between the two report modes, mapped to their labels in the reconciliation output.
COMPARED_MEASURES = {
    "views": "views",
    "impressions": "impressions",
    "engagements_total": "engagements",
}


def find_incomplete_reports(raw: RawTables) -> DataFrame:
    """Find requests whose ingested pages are not contiguous from page 0 to a page with no next-page token."""
    responses_df = raw.read("report_pages")
    version = F.struct(*RESPONSE_VERSION)
    # Explode each response to its own page, the next page and page 0 so that missing pages appear as rows.
    candidate_pages_df = responses_df.select(
        "request_id",
        "page_no",
        F.explode(
            F.array_distinct(
                F.array("page_no", F.col("page_no").cast("bigint") + 1, F.lit(0))
            )
        ).alias("slot"),
        version.alias("version"),
        F.struct("channel_id", "family", "http_status").alias("response"),
        succeeded().alias("succeeded"),
        (~is_non_empty("body.nextPageToken")).alias("is_last"),
    )
    is_ingested = F.col("succeeded") & (F.col("slot") == F.col("page_no"))
    pages_df = candidate_pages_df.groupBy("request_id", "slot").agg(
        F.max_by("is_last", F.when(is_ingested, F.col("version"))).alias("is_last"),
        F.max(F.struct("version", "response")).alias("newest"),
    )
    is_valid_page_no = F.col("slot") >= 0
    requests_df = pages_df.groupBy("request_id").agg(
        F.min(F.when(is_valid_page_no & F.isnull("is_last"), F.col("slot"))).alias(
            "first_missing"
        ),
        F.min(F.when(is_valid_page_no & F.col("is_last"), F.col("slot"))).alias(
            "last_page"
        ),
        F.count("is_last").alias("pages_landed"),
        F.max("newest")["response"].alias("response"),
    )
    return requests_df.filter(
        F.isnull("last_page") | (F.col("first_missing") < F.col("last_page"))
    ).select(
        "request_id",
        "response.channel_id",
        "response.family",
        F.col("first_missing").cast("int").alias("first_missing_page"),
        "pages_landed",
        F.col("response.http_status").alias("last_status"),
        (F.col("response.http_status") == HTTP_UNSUPPORTED).alias("unsupported"),
    )


def walk_playlists(raw: RawTables) -> DataFrame:
    """Check each playlist's pagination by following page tokens from the first page, whose token is empty."""
    responses_df = raw.read("playlist_pages").withColumnRenamed("playlist_id", "chain")
    pulls_df = responses_df.filter(succeeded()).select(
        "chain",
        F.coalesce("page_token", F.lit("")).alias("node"),
        empty_as_null("body.nextPageToken").alias("target"),
        array_size_or_zero("body.items").alias("entries"),
        *RESPONSE_VERSION,
    )
    pages_df = materialize(
        get_latest_records(pulls_df, ["chain", "node"], RESPONSE_VERSION).drop(
            *RESPONSE_VERSION
        ),
        "pages",
    )
    start_nodes_df = responses_df.select("chain", F.lit("").alias("node")).distinct()
    visited_df = traverse_chains(
        start_nodes_df, pages_df.select("chain", "node", "target").dropna()
    )

    tokens_df = pages_df.join(
        visited_df.withColumn("visited", F.lit(True)), ["chain", "node"], "full_outer"
    )
    is_reached = F.col("visited") & F.isnotnull("entries")
    traversal_stats_df = tokens_df.groupBy(F.col("chain").alias("playlist_id")).agg(
        F.bool_or(is_reached & F.isnull("target")).alias("ended"),
        F.max(F.when(F.isnull("entries"), F.col("node"))).alias("missing"),
        F.count_if(is_reached).alias("pages_reached"),
        F.count_if(F.isnull("visited")).alias("pages_unreached"),
        or_zero(F.sum(F.when(is_reached, F.col("entries")))).alias("entries"),
    )
    outcome = (
        F.when(F.col("ended"), "complete")
        .when(F.isnotnull("missing"), "broken")
        .otherwise("loop")
    )
    return traversal_stats_df.select(
        "playlist_id",
        outcome.alias("outcome"),
        "pages_reached",
        "pages_unreached",
        "entries",
        empty_as_null("missing").alias("resume_token"),
    )


def find_restatements(raw: RawTables) -> DataFrame:
    """Find daily records whose view count differs between the first and latest pull."""
    key_cols = ["video_id", "channel_id", "date", "mode"]
    report_rows_df = reports.read_report_pulls(
        raw, F.col("family").isin("core", reports.CHANNEL)
    )
    pulls_df = report_rows_df.groupBy(*key_cols, *RESPONSE_VERSION).agg(
        F.max_by(to_count("views"), "row_no").alias("views")
    )
    daily_df = pulls_df.groupBy(*key_cols).agg(
        F.count("*").alias("pulls"),
        F.min_by("views", F.struct(*RESPONSE_VERSION)).alias("first_views"),
        F.max_by("views", F.struct(*RESPONSE_VERSION)).alias("last_views"),
        F.max("pulled_at").alias("last_pulled_at"),
    )
    return daily_df.filter(F.col("first_views") != F.col("last_views")).select(
        "mode",
        "channel_id",
        "video_id",
        "date",
        "pulls",
        "first_views",
        "last_views",
        "last_pulled_at",
    )


def reconcile_modes(per_video_df: DataFrame, bulk_df: DataFrame) -> DataFrame:
    """Find daily video rows that differ between the two report modes, for channels with both. Each input is read twice."""
    join_keys = ["channel_id", "video_id", "date"]
    common_channels_df = (
        per_video_df.select("channel_id")
        .distinct()
        .join(bulk_df.select("channel_id").distinct(), "channel_id")
    )

    def select_compared_measures(daily_df: DataFrame, mode: str) -> DataFrame:
        return lookup(daily_df, common_channels_df, ["channel_id"], "left_semi").select(
            *join_keys, F.struct(*COMPARED_MEASURES).alias(mode)
        )

    joined_df = select_compared_measures(per_video_df, "per_video").join(
        select_compared_measures(bulk_df, "bulk"), join_keys, "full_outer"
    )
    finding = (
        F.when(F.isnull("bulk"), "only_per_video")
        .when(F.isnull("per_video"), "only_bulk")
        .otherwise("differs")
    )
    measure_cols = [
        F.col(f"{mode}.{measure}").alias(f"{mode}_{label}")
        for measure, label in COMPARED_MEASURES.items()
        for mode in ("per_video", "bulk")
    ]
    return joined_df.filter(~F.col("per_video").eqNullSafe(F.col("bulk"))).select(
        *join_keys, finding.alias("finding"), *measure_cols
    )


def reconcile_channels(
    channel_daily_df: DataFrame, video_daily_df: DataFrame
) -> DataFrame:
    """Compare channel-level views with the sum of video-level views, per channel and month."""
    combined_df = channel_daily_df.select(
        "channel_id", "date", "channel_views"
    ).unionByName(
        video_daily_df.select(
            "channel_id", "date", F.col("views").alias("video_views")
        ),
        allowMissingColumns=True,
    )
    view_totals = [
        or_zero(F.sum(name)).alias(name) for name in ("channel_views", "video_views")
    ]
    daily_df = combined_df.groupBy("channel_id", "date").agg(*view_totals)
    views_diff = F.col("channel_views") - F.col("video_views")
    return daily_df.groupBy(
        "channel_id", month_start("date").alias("month_start_date")
    ).agg(
        *view_totals,
        F.sum(views_diff).alias("difference"),
        F.count("*").alias("days"),
        F.count_if(views_diff != 0).alias("days_differing"),
        F.min_by(
            "date", F.when(views_diff != 0, F.struct(-F.abs(views_diff), "date"))
        ).alias("worst_date"),
    )
