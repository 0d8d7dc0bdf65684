"""Tests for rankings, trends and monthly metrics, using synthetic data and hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from reachmart.plans.overview import queries as overview
from reachmart.plans.video import queries
from tests.compare import rows
from tests.landed import make_catalogue, make_record, report, video, write_tables

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write raw tables for one channel with two videos. 6 and 13 January and 3 February 2025 are Mondays."""
    impression_headers = [
        "day",
        "videoThumbnailImpressions",
        "videoThumbnailImpressionsClickRate",
    ]
    channel_headers = ["day", "views", "subscribersGained", "subscribersLost"]
    pages = [
        report(
            [
                ["2025-01-06", "10", "30", "0", "50"],
                ["2025-01-12", "30", "60", "0", "10"],
                ["2025-01-13", "16"],
            ]
        ),
        report([["2025-02-03", "20"], ["2025-04-01", "4"]]),
        report(
            [["2025-01-06", "100", "0.1"], ["2025-01-12", "300", "0.5"]],
            impression_headers,
            family="impressions",
        ),
        report(
            [["2025-01-06", "3", "1"], ["2025-02-03", "5", "0"]],
            ["day", "likes", "shares"],
            family="engagement",
        ),
        report([["2025-01-07", "44"], ["2025-02-04", "0"]], video_id="w"),
        report(
            [["2025-01-01", "5", "4", "1"], ["2025-01-08", "7", "0", "1"]],
            channel_headers,
            family="channel",
        ),
    ]
    outreach_fields = {
        "external_account_id": "a",
        "external_campaign_id": "c",
        "invites_accepted": 2,
    }
    outreach_days = [
        make_record(
            "2025-01-20", messages_sent=8, messages_responded=2, **outreach_fields
        )
    ]
    tables = make_catalogue(ch=[video("v"), video("w")])
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        **tables,
        report_pages=pages,
        outreach_days=outreach_days,
    )


def test_weekly_rates_are_weighted_and_ties_share_a_rank(spark, folder):
    week_df = queries.video_rank_weekly(spark, folder).filter(
        "week_start_date_id = 20250106 AND video_id = 'v'"
    )
    assert rows(week_df, "metric_name", "metric_value", "rank_desc", "rank_asc") == [
        ("engagement_rate", Decimal("0.1"), 1, 2),
        ("engagements_total", 4, 1, 2),
        ("impression_ctr", Decimal("0.4"), 1, 1),
        ("retention_rate", Decimal("0.2"), 1, 1),
        ("subscribers_gained", 0, 1, 1),
        ("views", 40, 2, 1),
        ("watch_time_hours", Decimal("1.5"), 1, 2),
    ]


def test_week_without_views_ends_streak(spark, folder):
    streaks_df = queries.leaderboard_streaks(spark, folder).filter(
        "video_id = 'v' AND metric_name = 'views'"
    )
    assert rows(streaks_df, "first_week", "weeks", "best_rank", "weeks_at_top") == [
        (date(2025, 1, 6), 2, 1, 1),
        (date(2025, 2, 3), 1, 1, 1),
        (date(2025, 3, 31), 1, 1, 1),
    ]


def test_rollup_counts_distinct_active_videos_at_each_level(spark, folder):
    assert rows(
        queries.video_kpi_rollup(spark, folder),
        "level",
        "quarter",
        "month",
        "active_videos",
        "views",
    ) == [
        ("channel", None, None, 2, 124),
        ("month", 1, 1, 2, 100),
        ("month", 1, 2, 1, 20),
        ("month", 2, 4, 1, 4),
        ("quarter", 1, None, 2, 120),
        ("quarter", 2, None, 1, 4),
        ("total", None, None, 2, 124),
        ("year", None, None, 2, 124),
    ]


def test_rolling_7_day_window_includes_unreported_days(spark, folder):
    trend = rows(
        queries.channel_rolling_trend(spark, folder),
        "date",
        "reported",
        "views_7d",
        "subscribers_running",
    )
    assert [row[1:] for row in trend] == [
        (True, 5, 3),
        *[(False, 5, 3)] * 6,
        (True, 7, 2),
    ]


def test_view_spikes_use_previous_28_days_as_baseline(spark, folder):
    spikes_df = queries.video_view_spikes(spark, folder)
    assert rows(spikes_df, "video_id", "date", "views", "previous_views", "ratio") == [
        ("v", date(2025, 2, 3), 20, 56, 10)
    ]


def test_monthly_summary_combines_platforms_and_compares_only_consecutive_months(
    spark, folder
):
    columns = (
        "platform",
        "month_start_date",
        "exposures",
        "engagements",
        "audience_change",
        "previous_exposures",
    )
    assert rows(overview.cross_platform_monthly(spark, folder), *columns) == [
        ("outreach", JANUARY, 8, 2, 2, None),
        ("video", JANUARY, 100, 4, 2, None),
        ("video", FEBRUARY, 20, 5, 0, 100),
        ("video", APRIL, 4, 0, 0, None),
    ]


def test_dashboard_kpis_compute_ratio_of_sums_and_month_over_month_change(
    spark, folder
):
    kpis_df = overview.dashboard_kpis(spark, folder).filter(
        "platform = 'video' AND kpi = 'engagement_rate'"
    )
    assert rows(kpis_df, "month_start_date", "value", "previous_value", "change") == [
        (JANUARY, 0.04, None, None),
        (FEBRUARY, 0.25, 0.04, pytest.approx(5.25)),
        (APRIL, 0, None, None),
    ]
