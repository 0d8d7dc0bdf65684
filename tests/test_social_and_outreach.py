"""Example-based tests for the social and outreach fact tables, using synthetic data."""

from __future__ import annotations

from reachmart.plans.outreach import queries as outreach
from reachmart.plans.social import queries as social
from tests.compare import rows
from tests.landed import make_record


def test_follower_net_change_spans_date_gaps_but_not_null_totals(spark, make_raw):
    totals = {
        "2025-01-01": 10,
        "2025-01-09": 7,
        "2025-01-10": None,
        "2025-01-11": 9,
        None: 99,
    }
    records = [
        make_record(
            day, platform="facebook", profile_id="p", followers_total=totals[day]
        )
        for day in totals
    ]
    page_daily_df = social.facebook_page_daily(
        spark, make_raw(social_profile_days=records * 2).folder
    )
    assert [
        change
        for _, change in rows(page_daily_df, "date_id", "page_followers_netchange")
    ] == [None, -3, None, None]


def test_posts_are_kept_per_linkedin_account_but_deduplicated_across_facebook_pages(
    spark, make_raw
):
    post_fields = {"post_id": "x", "likes": -1, "shares": 4, "reposts": 10}
    records = [
        make_record(
            "2025-01-01",
            platform=platform,
            profile_id=profile,
            comments=comments,
            **post_fields,
        )
        for platform in ("linkedin", "facebook")
        for profile, comments in (("a", "1.2K"), ("b", " 2.9 "), ("", "5"))
    ]
    folder = make_raw(social_post_days=records).folder
    linkedin_df = social.linkedin_post_daily(spark, folder)
    facebook_df = social.facebook_post_daily(spark, folder)
    assert rows(
        linkedin_df, "external_account_id", "comments", "engagements_total"
    ) == [("a", None, 13), ("b", 2, 15)]
    assert rows(facebook_df, "page_id", "post_comments", "post_engagements_total") == [
        ("b", 2, 5)
    ]
