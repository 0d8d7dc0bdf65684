"""Example-based tests for the video jobs, using synthetic data."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from reachmart.plans.video import queries, reports
from reachmart.warehouse.tables import CALENDAR_DIM, CHANNEL_DAILY, VIDEO_DAILY
from tests.compare import rows
from tests.landed import (
    make_catalogue,
    channel,
    make_playlist_page,
    report,
    response,
    video,
)

JAN_1, JAN_2 = date(2025, 1, 1), date(2025, 1, 2)
FEBRUARY = {"start_date": date(2025, 2, 1), "end_date": date(2025, 2, 28)}


def test_video_attributes(spark, make_raw):
    videos = [
        video(
            "a",
            "2025-01-31T23:30:00-05:00",
            title="😀" * 201,
            tags=["x", None, "y"],
            liveBroadcastContent="upcoming",
        ),
        video("b", None, tags=[None], defaultLanguage="", defaultAudioLanguage="en")
        | {"liveStreamingDetails": {}},
        video("c", "soon", tags=[""]) | {"liveStreamingDetails": {"actualEndTime": ""}},
    ]
    tables = make_catalogue(ch=videos)
    tables["video_responses"].append(
        response({"items": [video("unlisted"), None]}, channel_id="ch")
    )
    video_dim_df = queries.video_dim(spark, make_raw(**tables).folder)
    assert rows(
        video_dim_df, "video_id", "title", "publish_date", "tags", "language", "is_live"
    ) == [
        ("a", "😀" * 200, date(2025, 1, 31), "x,y", None, True),
        ("b", "", None, None, "en", False),
        ("c", "", None, "", None, True),
    ]


def test_pages_inherit_headers_from_latest_first_page_of_request(spark, make_raw):
    pages = [
        report(
            [["1", "2025-01-01"]], ["day", "views"], request_id=1, pulled="2025-02-01"
        ),
        report(
            [["2", "2025-01-02", "3", "surplus"]],
            ["views", "day", "views"],
            request_id=1,
            pulled="2025-02-02",
        ),
        report(
            [["4", "2025-01-03", "5"], ["6", "2025-01-03", "7"], None],
            None,
            request_id=1,
            page_no=1,
        ),
        report([["2025-01-04", "8"]], request_id=2, page_no=1),
        report([["2025-01-05", "9"]], request_id=2, status=500),
    ]
    decoded_df = queries.report_rows(spark, make_raw(report_pages=pages).folder)
    assert rows(decoded_df, "date", "views") == [
        (JAN_1, 1),
        (JAN_2, 3),
        (date(2025, 1, 3), 7),
    ]


def test_duplicate_header_uses_last_cell_present_in_row(spark, make_raw):
    report_rows = [
        ["2025-01-01", "5"],
        ["2025-01-02", "6", "7"],
        ["2025-01-03", "8", None],
        ["2025-01-04"],
    ]
    decoded_df = queries.report_rows(
        spark,
        make_raw(report_pages=[report(report_rows, ["day", "views", "views"])]).folder,
    )
    assert [views for _, views in rows(decoded_df, "date", "views")] == [
        5,
        7,
        None,
        None,
    ]


def test_header_join_distributes_skewed_request_across_partitions(make_raw, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    responses = [report([["2025-01-01", "1"]], request_id=-1) for _ in range(4000)]
    raw = make_raw(
        report_pages=[
            *responses,
            *responses[:1] * 1000,
            report([], ["views"], request_id=-1, pulled="2025-04-02"),
        ]
    )
    pages_df = reports.with_headers(
        reports.extract_report_pages(raw.read("report_pages")), F.lit(True)
    )
    partition_counts = rows(
        pages_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "headers")
        .count()
    )
    assert all(
        headers == ["views"] and row_count < 1300
        for _, headers, row_count in partition_counts
    )
    assert sum(row_count for *_, row_count in partition_counts) == 5001


def test_metric_families_are_left_joined_to_core_daily_rows(spark, make_raw):
    pages = [
        report([["2025-01-01", "12.7", "7.5", "0.545", "0.8"]]),
        report([["2025-01-02", "x", "100", "0.575", "45.678"], ["2025-01-03"]]),
        report(
            [["2025-01-01", "4.56789"]],
            ["day", "videoThumbnailImpressionsClickRate"],
            family="impressions",
        ),
        report(
            [["2025-01-01", "3", "2"], ["2025-01-09", "1", "1"]],
            ["day", "likes", "shares"],
            family="engagement",
        ),
        report([["2024-12-31", "1"]]),
        report([["2025-01-01", "1"]], channel_id="other"),
    ]
    raw = make_raw(**make_catalogue(ch=[video("v", "2025-01-20")]), report_pages=pages)
    daily_df = queries.video_daily_per_video(spark, raw.folder)
    core_measures = ["views", "watch_time_hours", "avg_view_duration", "retention_rate"]
    measures = [*core_measures, "impression_ctr", "engagements_total"]
    assert [row[1:] for row in rows(daily_df, "date", *measures)] == [
        (12, 0.12, 0.55, 0.8, 4.5679, 5),
        (0, 1.67, 0.57, 0.4568, 0, 0),
        (0, 0, 0, None, 0, 0),
    ]


def test_report_slice_filters_by_channel_and_video_and_rejects_unknown_metrics(
    spark, make_raw
):
    pages = [
        report([["2025-01-20", "1"], ["2025-01-01", "2"]]),
        report(
            [["2025-01-20", "v", "3"], ["2025-01-20", "w", "4"]],
            ["day", "video", "views"],
            video_id=None,
        ),
        report([["2025-01-20", "5"]], channel_id="other"),
        report([["2025-01-20", "6"]], family="channel"),
    ]
    folder = make_raw(report_pages=pages).folder
    assert rows(
        queries.report_slice(spark, folder, channel_id="ch", video_id="v"),
        "metric_value",
    ) == [(1,), (3,)]
    with pytest.raises(ValueError, match="dislikes"):
        queries.report_slice(spark, folder, metrics=["views", "dislikes"])


def test_backfill_windows_cover_channel_history_without_gaps_or_overlaps(
    spark, make_raw
):
    videos = [
        video("a", "2023-12-15"),
        video("b", "2024-01-31"),
        video("c", None),
        video("d", "2024-03-03"),
    ]
    folder = make_raw(
        **make_catalogue(ch=videos, future=[video("e", "2024-03-20")], idle=[])
    ).folder
    windows_df = queries.month_windows(spark, folder, date(2024, 3, 2))
    assert rows(
        windows_df.filter("channel_id = 'ch'"), "window_key", "eligible_videos"
    ) == [
        ("2023-12-15_to_2023-12-31", 1),
        ("2024-01-01_to_2024-01-31", 2),
        ("2024-02-01_to_2024-02-29", 2),
        ("2024-03-01_to_2024-03-02", 2),
    ]
    assert rows(
        queries.backfill_range(spark, folder, date(2024, 3, 2)),
        "channel_id",
        "window_key",
    ) == [
        ("ch", "2023-12-15_to_2024-03-02"),
        ("idle", "2023-03-03_to_2024-03-02"),
    ]


def test_playlist_pagination_is_classified_as_complete_loop_or_broken(spark, make_raw):
    tokens = {
        "complete": [(None, "a"), ("a", ""), ("stray", "a")],
        "loop": [("", "a"), ("a", "b"), ("b", "a")],
        "broken": [(None, "lost"), ("after", None)],
        "headless": [("a", None)],
    }
    pages = [
        make_playlist_page(["v"], name, next_token=next_token, page_token=page_token)
        for name in tokens
        for page_token, next_token in tokens[name]
    ]
    assert rows(
        queries.playlist_chain_walk(spark, make_raw(playlist_pages=pages).folder)
    ) == [
        ("uploads-broken", "broken", 1, 1, 1, "lost"),
        ("uploads-complete", "complete", 2, 1, 2, None),
        ("uploads-headless", "broken", 0, 1, 0, None),
        ("uploads-loop", "loop", 3, 0, 3, None),
    ]


def test_requests_with_missing_pages_are_incomplete(spark, make_raw):
    pages = [
        report([], request_id=1, next_token="more"),
        report([], request_id=1, page_no=2),
        report([], request_id=2),
        report([], request_id=2, page_no=5, next_token="more"),
        report(None, request_id=3, status=400),
    ]
    incomplete_df = queries.incomplete_reports(
        spark, make_raw(report_pages=pages * 2).folder
    )
    assert rows(
        incomplete_df, "request_id", "first_missing_page", "pages_landed", "unsupported"
    ) == [
        (1, 1, 2, False),
        (3, 0, 0, True),
    ]
