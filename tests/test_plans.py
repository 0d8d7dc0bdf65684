"""Regression tests for the physical plan properties that let queries scale to large inputs."""

from __future__ import annotations

import re

import pytest

from reachmart.cli import get_named_queries
from tests.compare import plans_written

# The JVM does not JIT-compile larger methods, which makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, tiny_folder, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain_query(name: str, mode: str = "simple") -> str:
        get_named_queries()[name](spark, tiny_folder).explain(mode)
        return capsys.readouterr().out

    return explain_query


def find_file_scans(plan_text: str, table: str) -> list[str]:
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("video_launch_curve")
    (report_scan,), (video_scan,) = find_file_scans(
        plan_text, "report_pages"
    ), find_file_scans(plan_text, "video_responses")
    for pushed_filter in (
        "EqualTo(http_status,200)",
        "EqualTo(family,core)",
        "IsNotNull(video_id)",
    ):
        assert pushed_filter in report_scan
    assert "nextPageToken" not in report_scan
    assert (
        "body:struct<items:array<struct<id:string,snippet:struct<publishedAt:string>>>>"
        in video_scan
    )


@pytest.mark.parametrize("name, decodings, copies", [("video_launch_curve", 1, 0)])
def test_report_rows_are_decoded_once_across_all_query_plans(
    plan, name, decodings, copies
):
    with plans_written() as plans:
        plans.append(plan(name))
    report_plans = [
        plan_text
        for plan_text in plans
        for scan in find_file_scans(plan_text, "report_pages")
        if "rows:array" in scan
    ]
    assert (
        sorted("posexplode(rows" in plan_text for plan_text in report_plans)
        == [False] * copies + [True] * decodings
    )


def test_three_report_families_are_deduplicated_and_merged_in_one_shuffle(
    plan, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": "128"}
    )  # Simulate a large input with more splits than cores
    plan_text = plan("video_daily_bulk")
    assert plan_text.count("- Exchange ") == 1
    assert "partial_max_by" in plan_text


@pytest.mark.parametrize(
    "name", ["report_rows", "video_dim", "facebook_post_daily", "latest_campaigns"]
)
def test_row_number_windows_apply_partial_group_limit_before_shuffle(
    plan, configure, name
):
    configure(NO_BROADCAST_SETTINGS)
    plan_text = plan(name)
    assert (
        plan_text.count("Window [row_number()")
        == len(re.findall(r"WindowGroupLimit .* Partial", plan_text))
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "report_rows",
        "video_daily_per_video",
        "video_dim",
        "campaign_metrics",
        "video_star_view",
    ],
)
def test_generated_methods_stay_under_jit_size_limit(plan, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "name",
    [
        "video_daily_bulk",
        "pending_windows",
        "email_star_view",
        "tag_performance",
        "upsert_video",
    ],
)
def test_no_forced_broadcast_or_single_partition_exchange(plan, configure, name):
    configure(NO_BROADCAST_SETTINGS)
    with plans_written() as plans:
        plans.append(plan(name))
    plan_text = "".join(plans)
    assert "BroadcastExchange" not in plan_text
    assert "SinglePartition" not in plan_text
