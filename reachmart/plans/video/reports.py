"""Decode analytics reports into typed rows.

A report is a paginated matrix of strings, with the column headers on page 0. It covers one metric
family for one video (mode ``per_video``), all videos of a channel (``bulk``) or the channel as a whole.
Later pulls can restate a day, so every decoded row includes the version of its pull.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import parse_date
from reachmart.functions.numbers import parse_number
from reachmart.functions.text import is_non_empty
from reachmart.operators.joins import lookup
from reachmart.operators.picking import get_latest_records
from reachmart.scratch import materialize
from reachmart.sources.raw import (
    RESPONSE_VERSION,
    RawTables,
    repartition_if_few_splits,
    succeeded,
)

PER_VIDEO = "per_video"
BULK = "bulk"
CHANNEL = "channel"

# Metrics by family. Report headers use the same names in camel case.
FAMILY_METRICS = {
    "core": (
        "views",
        "estimated_minutes_watched",
        "average_view_duration",
        "average_view_percentage",
    ),
    "impressions": (
        "video_thumbnail_impressions",
        "video_thumbnail_impressions_click_rate",
    ),
    "engagement": ("likes", "comments", "shares", "subscribers_gained"),
    CHANNEL: (
        "views",
        "estimated_minutes_watched",
        "subscribers_gained",
        "subscribers_lost",
    ),
}
METRICS = tuple(
    dict.fromkeys(metric for metrics in FAMILY_METRICS.values() for metric in metrics)
)
VIDEO_FAMILIES = ("core", "impressions", "engagement")

ROW_KEY = ("video_id", "channel_id", "date", "family", "mode")
ROW_VERSION = (*RESPONSE_VERSION, "row_no")

# Requests with more pages than this (including repeat pulls and duplicates) are salted to reduce join skew.
# Only the largest _SALTED_REQUESTS are salted; any request beyond that limit has under 0.1% of all pages.
HEAVY_REQUEST_THRESHOLD = 1000
_SALTED_REQUESTS, _LANES = 1000, 256


def channel_page_filter() -> Column:
    return F.col("family") == CHANNEL


def validate_mode(mode: str) -> None:
    if mode not in (PER_VIDEO, BULK):
        raise ValueError(f"the report mode is {PER_VIDEO!r} or {BULK!r}, not {mode!r}")


def video_page_filter(mode: str, families: Sequence[str] = VIDEO_FAMILIES) -> Column:
    """Return a filter for pages of the given video mode and families. Supports predicate pushdown."""
    validate_mode(mode)
    matches_mode = (
        F.isnotnull("video_id") if mode == PER_VIDEO else F.isnull("video_id")
    )
    return matches_mode & F.col("family").isin(*families)


def extract_report_pages(responses: DataFrame) -> DataFrame:
    """Return successful pages with their ``rows``. ``own_headers`` is null after page 0, and empty if page 0 has none."""
    own_headers = F.when(
        F.col("page_no") == 0, F.coalesce("body.columnHeaders.name", F.array())
    ).alias("own_headers")
    metadata_columns = [
        "request_id",
        "page_no",
        "channel_id",
        "video_id",
        "family",
        *RESPONSE_VERSION,
    ]
    return responses.filter(succeeded()).select(
        *metadata_columns, "body.rows", own_headers
    )


def with_headers(all_pages: DataFrame, page_filter: Column) -> DataFrame:
    """Filter the output of ``extract_report_pages`` and add the ``headers`` from each request's latest page 0.

    Most requests have a single response that includes its headers. The rest are identified by ID alone and
    their headers are materialized, so Spark knows their size and can broadcast them instead of shuffling every
    page. If they are too large to broadcast, it falls back to a shuffle join, with the most skewed requests salted.
    """
    has_multiple_responses = F.bool_or(page_filter) & (
        F.min("response_id") < F.max("response_id")
    )
    request_stats = all_pages.groupBy("request_id").agg(
        has_multiple_responses.alias("several"), F.count_if(page_filter).alias("pages")
    )
    requests = materialize(
        request_stats.filter(
            F.col("several") | (F.col("pages") > HEAVY_REQUEST_THRESHOLD)
        ),
        "paged-requests",
    )
    pages = repartition_if_few_splits(all_pages.filter(page_filter))
    if not (
        largest_requests := requests.orderBy(F.desc("pages")).take(_SALTED_REQUESTS)
    ):
        return pages.withColumnRenamed("own_headers", "headers")
    first_pages = lookup(
        all_pages.filter(F.col("page_no") == 0), requests, ["request_id"], "left_semi"
    )
    headers = get_latest_records(first_pages, ["request_id"], RESPONSE_VERSION).select(
        "request_id", "own_headers"
    )
    headers = materialize(headers.toDF("request_id", "headers"), "headers")
    join_keys = ["request_id"]
    if skewed_ids := [
        request.request_id
        for request in largest_requests
        if request.pages > HEAVY_REQUEST_THRESHOLD
    ]:
        salt_buckets = F.when(F.col("request_id").isin(skewed_ids), _LANES).otherwise(1)
        pages = pages.withColumn(
            "lane", F.pmod(F.hash("response_id", F.spark_partition_id()), salt_buckets)
        )
        headers = headers.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        join_keys = [*join_keys, "lane"]
    return lookup(pages, headers, join_keys, "left").withColumn(
        "headers", F.coalesce("headers", "own_headers")
    )


@cache
def _column_index(name: str) -> Column:
    """Return a column's zero-based index in the page headers. Duplicate headers resolve to the last occurrence."""
    first_word, *other_words = name.split("_")
    position_from_end = F.array_position(
        F.reverse("headers"), first_word + "".join(map(str.title, other_words))
    )
    return (
        (F.size("headers") - F.nullif(position_from_end, F.lit(0)))
        .cast("int")
        .alias(f"{name}_column")
    )


@cache
def _typed_cells() -> tuple[Column, ...]:
    def get_cell(name: str) -> Column:
        return F.get("cells", F.col(f"{name}_column"))

    return (
        F.when(~channel_page_filter(), F.coalesce("video_id", get_cell("video"))).alias(
            "video_id"
        ),
        parse_date(get_cell("day")).alias("date"),
        *[parse_number(get_cell(metric)).alias(metric) for metric in METRICS],
    )


def decode(pages: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Explode pages into one row per valid report row, with ``ROW_KEY``, ``ROW_VERSION`` and all ``METRICS``.

    Column indexes are resolved once per page, and Spark parses only the metrics used downstream. A duplicate header
    resolves to its last occurrence within the row's width, so pages with duplicates are resolved once per width.
    """
    mode = (
        F.when(channel_page_filter(), CHANNEL)
        .when(F.isnotnull("video_id"), PER_VIDEO)
        .otherwise(BULK)
    )
    metadata_columns = ["channel_id", "family", *RESPONSE_VERSION, *passthrough_columns]
    column_indexes = map(_column_index, ("day", "video", *METRICS))
    header_count = F.array_size("headers")
    widths = F.when(
        F.array_size(F.array_distinct("headers")) < header_count,
        F.sequence(F.lit(1), header_count),
    )
    pages = pages.select(
        "*", header_count.alias("full"), F.explode_outer(widths).alias("width")
    )
    pages = pages.withColumn(
        "headers", F.coalesce(F.slice("headers", 1, F.col("width")), "headers")
    )
    indexed_pages = pages.select(
        *metadata_columns,
        "video_id",
        mode.alias("mode"),
        "rows",
        "full",
        "width",
        *column_indexes,
    )
    raw_rows = indexed_pages.select("*", F.posexplode("rows").alias("row_no", "cells"))
    raw_rows = raw_rows.filter(
        F.isnull("width") | (F.col("width") == F.least(F.array_size("cells"), "full"))
    )
    typed_rows = raw_rows.select(*metadata_columns, "mode", "row_no", *_typed_cells())
    return typed_rows.filter(
        F.isnotnull("date") & (channel_page_filter() | is_non_empty("video_id"))
    )


def read_report_pulls(raw: RawTables, page_filter: Column) -> DataFrame:
    """Read and decode the pages matching ``page_filter``, keeping every pull of each day."""
    return decode(
        with_headers(extract_report_pages(raw.read("report_pages")), page_filter)
    )


def get_latest_pulls(pulls: DataFrame) -> DataFrame:
    """Deduplicate report rows by ``ROW_KEY``, keeping the latest pull."""
    return get_latest_records(pulls, ROW_KEY, ROW_VERSION).select(
        "mode", "channel_id", "video_id", "family", "date", *METRICS
    )


def get_report_slice(
    raw: RawTables,
    start_date: date,
    end_date: date,
    metrics: Sequence[str],
    channel_id: str | None = None,
    video_id: str | None = None,
) -> DataFrame:
    """Return the latest ``metrics`` in long format, filtered on each row's date rather than its request's date range."""
    if not metrics or set(metrics) - set(METRICS):
        raise ValueError(
            f"can't report {list(metrics)}; choose among {', '.join(METRICS)}"
        )
    page_filter = F.lit(True)
    row_filter = F.col("date").between(start_date, end_date)
    if channel_id is not None:
        page_filter &= F.col("channel_id") == channel_id
    if video_id is not None:
        page_filter &= F.isnull("video_id") | (F.col("video_id") == video_id)
        row_filter &= F.col("video_id") == video_id
    unpivoted = get_latest_pulls(
        read_report_pulls(raw, page_filter).filter(row_filter)
    ).unpivot(
        ["mode", "channel_id", "video_id", "family", "date"],
        sorted(set(metrics)),
        "metric_name",
        "metric_value",
    )
    return unpivoted.filter(F.isnotnull("metric_value"))
