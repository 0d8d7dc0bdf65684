"""Example-based tests for the email jobs, using synthetic data."""

from __future__ import annotations

import json
import shutil
from datetime import date

import pytest

from reachmart.plans.email import queries
from tests.compare import rows
from tests.landed import make_campaign, response

JANUARY = date(2025, 1, 1)
CUTOFF = "2025-01-01T00:00:00Z"
CLOCK = "2025-04-16T01:59:59+02:00"


def report(campaign_id: str, emails_sent, open_rate, **metadata) -> dict:
    body = {
        "id": campaign_id,
        "emails_sent": emails_sent,
        "opens": {"open_rate": open_rate},
        "clicks": "n/a",
    }
    return response(json.dumps(body), requested_id="ignored", **metadata)


@pytest.fixture
def raw(make_raw):
    campaigns = [
        make_campaign("at the cut-off", CUTOFF),
        make_campaign("february in utc", "2025-01-31T23:30:00-05:00"),
        make_campaign("no rate"),
        make_campaign("nothing sent", to="B"),
        make_campaign("unknown list", to="Z"),
        make_campaign("draft", status="save"),
        make_campaign("too early", "2024-12-31T23:59:59Z"),
        make_campaign("bad time", "junk"),
        make_campaign(""),
        make_campaign("no report", "2025-02-01T00:00:00Z"),
    ]
    reports = [
        report("at the cut-off", 100, 0.5),
        report("at the cut-off", 999, 0.9, pulled="2025-04-02"),
        report("february in utc", "300", "0.1"),
        report("no rate", 600.9, "NaN"),
        report("nothing sent", 0, 0.9),
        report("unknown list", 50, 0.2),
        *[
            report(campaign_id, 10, 0.3)
            for campaign_id in ("draft", "too early", "bad time")
        ],
        response('{"id":"no report","emails_sent":5', requested_id="no report"),
    ]
    history = [
        {"month": "2025-02", "unsubscribed": "4"},
        {
            "month": "2025-01",
            "existing": "100",
            "subscribed": "10",
            "unsubscribed": "3",
            "cleaned": "2",
        },
        {"month": "2025-13"},
    ]
    return make_raw(
        mail_list_pages=[
            response(
                {"lists": [{"id": "B"}, {"id": "A"}, {}, {"id": "B"}]}, page_offset=0
            )
        ],
        mail_campaign_pages=[response({"campaigns": campaigns}, page_offset=0)],
        mail_reports=reports,
        mail_growth_responses=[response({"history": history}, list_id="A")],
    )


def test_monthly_rates_are_weighted_by_emails_sent(spark, raw):
    monthly_df = queries.campaign_monthly(spark, raw.folder)
    assert rows(
        monthly_df,
        "campaign_monthly_id",
        "month_start_date",
        "audience_id",
        "emails_sent",
        "open_rate",
    ) == [
        (1, JANUARY, 2, 1000, 0.2),
        (2, JANUARY, 4, 0, None),
        (3, JANUARY, None, 50, 0.2),
    ]


def test_equal_rates_tie_and_unknown_audience_is_ranked(spark, raw):
    ranked_df = queries.audience_leaderboard(spark, raw.folder).filter(
        "metric_name = 'open_rate'"
    )
    assert rows(ranked_df, "audience_id", "rank_desc", "rank_asc") == [
        (2, 1, 1),
        (None, 1, 1),
    ]


def test_audience_growth(spark, raw):
    growth_df = queries.audience_monthly(spark, raw.folder)
    columns = ["audience_monthly_id", "subscribers_total", "subscribers_netchange"]
    assert rows(growth_df, *columns) == [(1, None, -4), (2, 100, 5)]


def test_full_extract_is_sorted_by_send_time_descending(spark, raw, tmp_path):
    preview_df = queries.latest_campaigns(
        spark, raw.folder, n=2, output=str(tmp_path / "extract")
    )
    assert rows(preview_df, "place", "mailchimp_campaign_id") == [
        (1, "february in utc"),
        (2, "no report"),
    ]
    send_times = (
        spark.read.parquet(str(tmp_path / "extract")).toArrow()["send_time"].to_pylist()
    )
    assert (len(send_times), send_times) == (6, sorted(send_times, reverse=True))


@pytest.mark.parametrize("rate", [1 / 3, 1 / 3_000_000, 1e-30])
def test_monthly_rates_are_not_rounded(spark, make_raw, rate):
    campaign_page = response(
        {"campaigns": [make_campaign("a"), make_campaign("b")]}, page_offset=0
    )
    raw = make_raw(
        mail_campaign_pages=[campaign_page],
        mail_reports=[report("a", 1, rate), report("b", 3, rate)],
    )
    assert rows(queries.campaign_monthly(spark, raw.folder), "open_rate") == [(rate,)]
