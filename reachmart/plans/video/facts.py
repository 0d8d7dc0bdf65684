"""Build the daily video and channel fact tables and refresh them incrementally from report pulls."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import date_key, month_key
from reachmart.operators.joins import lookup
from reachmart.plans.video import catalogue, daily, reports, windows
from reachmart.plans.video.pulls import ReportPulls
from reachmart.scratch import materialize
from reachmart.session import run_concurrently
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import QUARANTINE, STATE, Warehouse
from reachmart.warehouse.table import Table
from reachmart.warehouse.tables import CHANNEL_DAILY, VIDEO_DAILY

REJECTED_VIDEO_DAYS = Table(
    QUARANTINE,
    "rejected_video_days",
    """video_id string not null, channel_id string not null, date_id int not null, reason string, views bigint,
    watch_time_hours double, avg_view_duration double, impressions bigint, impression_ctr double,
    retention_rate double, likes bigint, comments bigint, shares bigint, subscribers_gained bigint""",
    key=("video_id", "channel_id", "date_id"),
    dated_by="date_id",
)

# Video attributes that the fact rows depend on.
FACT_ATTRIBUTES = ("publish_date", "duration_seconds", "is_live")


class RefreshState:
    """State tables recording the videos, windows and pulls version used by a job's most recent refresh."""

    def __init__(self, job: str):
        attributes_ddl = "publish_date date, duration_seconds bigint, is_live boolean"
        self.videos = Table(
            STATE,
            f"{job}_videos",
            f"video_id string, channel_id string, {attributes_ddl}",
            key=(),
        )
        self.windows = Table(
            STATE,
            f"{job}_windows",
            "channel_id string, window_start date, window_end date",
            key=(),
        )
        self.pulls = Table(STATE, f"{job}_pulls_version", "version bigint", key=())


# A build also maintains ranks and publish counts, so it must still process changes that a refresh has already handled.
REFRESH_BASIS = RefreshState("refreshed")
BUILD_BASIS = RefreshState("built")


def build_fact_candidates(
    daily_df: DataFrame,
    videos: DataFrame,
    planned_windows_df: DataFrame,
    mode: str,
    by_month: bool = True,
) -> DataFrame:
    """Build candidate fact rows from merged daily reports within each channel's planned date range.

    Invalid rows have a rejection ``reason``. Per-video reports are limited to the channel's own videos, published by
    the end of the range and, if ``by_month``, by the end of the row's month. Bulk reports include unknown videos too.
    """
    date_ranges_df = planned_windows_df.groupBy("channel_id").agg(
        F.min("window_start").alias("first"), F.max("window_end").alias("last")
    )
    attributes_df = videos.select("video_id", "channel_id", *FACT_ATTRIBUTES)
    if mode == reports.PER_VIDEO:
        joined_df = lookup(
            daily_df,
            lookup(attributes_df, date_ranges_df, ["channel_id"]),
            ["video_id", "channel_id"],
        )
        joined_df = joined_df.filter(
            F.col("publish_date")
            <= (F.least(F.last_day("date"), "last") if by_month else F.col("last"))
        )
    else:
        joined_df = lookup(
            lookup(daily_df, date_ranges_df, ["channel_id"]),
            attributes_df.drop("channel_id"),
            ["video_id"],
            "left",
        )
    has_overflow = reduce(
        operator.or_,
        [
            check.offends()
            for check in VIDEO_DAILY.checks()
            if check.rule == "precision"
        ],
    )
    return daily.with_date_id(
        joined_df.filter(F.col("date").between(F.col("first"), F.col("last"))).select(
            *daily_df.columns,
            catalogue.content_length(F.col("duration_seconds")).alias(
                "content_length_category"
            ),
            "is_live",
            F.when(has_overflow, "overflow").alias("reason"),
        )
    )


def select_valid_rows(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates with no rejection reason, conformed to the video fact schema."""
    return VIDEO_DAILY.conform(candidates_df.filter(F.isnull("reason")))


def build_backfill_candidates(
    raw: RawTables,
    as_of: date,
    families: Sequence[str] = reports.VIDEO_FAMILIES,
    videos: DataFrame | None = None,
) -> DataFrame:
    """Build candidate rows for a full per-video backfill without a warehouse. Pass ``videos`` to avoid recomputing it."""
    daily_df, videos = run_concurrently(
        raw.spark,
        lambda: daily.read_video_days(raw, reports.PER_VIDEO, families),
        lambda: (
            materialize(catalogue.video_dim(raw, FACT_ATTRIBUTES), "videos")
            if videos is None
            else videos
        ),
    )
    planned_windows_df = windows.plan_windows(
        catalogue.channel_dim(raw), videos, as_of, by_month=False
    )
    return build_fact_candidates(
        daily_df, videos, planned_windows_df, reports.PER_VIDEO
    )


def build_backfill_rows(
    raw: RawTables,
    as_of: date,
    families: Sequence[str] = reports.VIDEO_FAMILIES,
    videos: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that a full per-video backfill would write."""
    return select_valid_rows(build_backfill_candidates(raw, as_of, families, videos))


@dataclass(frozen=True)
class DailyFactBuilder:
    """Builds the daily fact tables from the ``pulls`` of one report mode, for the given videos and planned windows."""

    warehouse: Warehouse
    pulls: ReportPulls
    mode: str
    videos: DataFrame
    planned: DataFrame
    by_month: bool = True

    def store(
        self,
        date_ids: Collection[int],
        windows_df: DataFrame | None = None,
        delete_invalid: bool = False,
    ) -> None:
        """Upsert the given dates into both fact tables, optionally restricted to the windows in ``windows_df``.

        If a row's latest pull can't be stored, the existing row is deleted with ``delete_invalid`` and kept otherwise.
        """
        if date_ids:
            pulls_df = (
                self.pulls.read(date_ids)
                if windows_df is None
                else windows.filter_to_windows(self.pulls.read(date_ids), windows_df)
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: self.store_videos(pulls_df, date_ids, delete_invalid),
                lambda: self._store_channels(pulls_df, date_ids, delete_invalid),
            )

    def store_videos(
        self,
        pulls_df: DataFrame,
        date_ids: Collection[int],
        delete_invalid: bool = False,
    ) -> None:
        """Stage the candidate rows, upsert the valid ones into the video fact table and quarantine the rest."""
        warehouse = self.warehouse
        key_cols = VIDEO_DAILY.key
        candidates_df = build_fact_candidates(
            daily.clean_video_measures(pulls_df),
            self.videos,
            self.planned,
            self.mode,
            self.by_month,
        )
        staged_df = warehouse.stage(VIDEO_DAILY.name, candidates_df)
        if self.mode == reports.BULK:
            staged_df = lookup(
                staged_df,
                staged_df.groupBy(*key_cols).count().filter("count > 1"),
                key_cols,
                "left",
            )
            staged_df = staged_df.withColumn(
                "reason",
                F.when(F.isnull("count"), F.col("reason")).otherwise("repeated_key"),
            )
        processed_keys_df = (
            _get_reported_keys(pulls_df, "core", VIDEO_DAILY)
            if delete_invalid
            else staged_df.select(*key_cols)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(
                VIDEO_DAILY,
                select_valid_rows(staged_df),
                processed_keys_df if delete_invalid else None,
                date_ids,
            ),
            lambda: warehouse.merge(
                REJECTED_VIDEO_DAYS,
                staged_df.filter(F.isnotnull("reason")),
                processed_keys_df,
                date_ids,
            ),
        )

    def _store_channels(
        self, pulls_df: DataFrame, date_ids: Collection[int], delete_invalid: bool
    ) -> None:
        channel_daily_df = windows.filter_to_windows(
            daily.clean_channel_measures(pulls_df), self.planned
        ).drop("window_end")
        staged_df = self.warehouse.stage(
            CHANNEL_DAILY.name, daily.with_date_id(channel_daily_df)
        )
        processed_keys_df = (
            _get_reported_keys(pulls_df, reports.CHANNEL, CHANNEL_DAILY)
            if delete_invalid
            else None
        )
        self.warehouse.merge(CHANNEL_DAILY, staged_df, processed_keys_df, date_ids)

    def days_in(self, windows_df: DataFrame) -> set[int]:
        """Return the date keys that have a pull within any of the given monthly windows."""
        table = self.pulls.memory.table
        months = windows_df.agg(F.collect_set(month_key("window_start"))).first()[0]
        return (
            table.days_of(
                windows.filter_to_windows(
                    self.warehouse.read(table, months), windows_df
                )
            )
            if months
            else set()
        )

    def stale_days(self, state: RefreshState) -> set[int]:
        """Return the date keys that may be stale due to new pulls or changed videos or windows since the last ``settle``."""
        warehouse = self.warehouse
        pull_store = self.pulls.memory
        if not warehouse.periods(state.pulls):
            return pull_store.days_changed_since(0)

        def find_changed_video_dates() -> set[int]:
            combined_df = state.videos.conform(self.videos).unionByName(
                warehouse.read(state.videos)
            )
            changed_df = materialize(
                combined_df.groupBy(*combined_df.columns).count().filter("count = 1"),
                "changed-videos",
            )
            changed_count, publish_date_ids = changed_df.agg(
                F.count("*"), F.collect_set(date_key("publish_date"))
            ).first()
            months = (
                {period // 100 for period in warehouse.periods(pull_store.table)}
                if changed_count
                else set()
            )
            if self.mode == reports.PER_VIDEO and self.by_month:
                months = {
                    month
                    for month in months
                    if publish_date_ids and month >= min(publish_date_ids) // 100
                }
            pulls_df = lookup(
                warehouse.read(pull_store.table, months),
                changed_df.select("video_id"),
                ["video_id"],
                "left_semi",
            )
            return (
                pull_store.table.days_of(pulls_df) | set(publish_date_ids)
                if months
                else set()
            )

        changed_windows_df = self.planned.join(
            warehouse.read(state.windows), list(windows.WINDOW_KEY), "left_anti"
        )
        stale_date_sets = run_concurrently(
            warehouse.spark,
            find_changed_video_dates,
            lambda: self.days_in(changed_windows_df),
            lambda: pull_store.days_changed_since(
                warehouse.read(state.pulls).first().version
            ),
        )
        return set().union(*stale_date_sets)

    def settle(self, state: RefreshState) -> None:
        """Save the current videos, windows and pulls version to ``state``, marking the tables as up to date."""
        warehouse = self.warehouse
        version = self.pulls.memory.version()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(state.videos, self.videos),
            lambda: warehouse.replace(state.windows, self.planned),
            lambda: warehouse.replace(
                state.pulls, warehouse.spark.sql(f"SELECT {version} AS version")
            ),
        )


def _get_reported_keys(
    pulls_df: DataFrame, family: str, fact_table: Table
) -> DataFrame:
    """Return the fact table keys that have, or previously had, a pull for the report family."""
    return daily.with_date_id(
        pulls_df.filter(F.isnotnull(family) | F.col("voided"))
    ).select(*fact_table.key)
