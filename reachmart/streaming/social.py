"""Streaming jobs for daily LinkedIn and Facebook metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.functions.dates import date_from_key, week_start
from reachmart.functions.numbers import or_zero
from reachmart.plans.social import facts
from reachmart.plans.social.followers import changed_profile_days
from reachmart.streaming.job import StreamJob
from reachmart.warehouse.memory import Memory
from reachmart.warehouse.store import DASHBOARD
from reachmart.warehouse.table import Table

POST_WEEKLY = Table(
    DASHBOARD,
    "post_weekly",
    """platform string not null, profile_id string not null, week_start_date date not null, posts bigint,
    impressions bigint, clicks bigint, engagements_total bigint""",
    key=("profile_id", "platform", "week_start_date"),
    dated_by="week_start_date",
)
FOLLOWER_CHANGE = Table(
    DASHBOARD,
    "follower_change",
    """platform string not null, profile_id string not null, date_id int not null, followers_total bigint,
    followers_net_change bigint""",
    key=("profile_id", "platform", "date_id"),
    dated_by="date_id",
)


class PostWeekly(StreamJob):
    """Incrementally update weekly post totals per profile. Restated daily metrics replace the previous values."""

    name = "post_weekly"
    source = "social_post_days"
    target = POST_WEEKLY

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pulls = facts.extract_post_pulls(batch_df).withColumn(
            "week_start_date", week_start(date_from_key("date_id"))
        )
        state = Memory(
            self.warehouse,
            self.name,
            pulls.schema,
            facts.post_days,
            dated_by="week_start_date",
        )
        # Re-aggregate entire weeks, because a restatement can move a post to another profile.
        affected_weeks = state.absorb(pulls)
        daily_metrics = state.read(affected_weeks)
        weekly_totals = daily_metrics.groupBy(*self.target.key).agg(
            F.count_distinct("post_id").alias("posts"),
            *[
                or_zero(F.sum(name)).alias(name)
                for name in ("impressions", "clicks", "engagements_total")
            ],
        )
        self.warehouse.replace_days(self.target, weekly_totals, affected_weeks)


class FollowerChange(StreamJob):
    """Incrementally update daily follower changes. A late or restated day also corrects the profile's next row."""

    name = "follower_change"
    source = "social_profile_days"
    target = FOLLOWER_CHANGE

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pulls = facts.extract_profile_pulls(batch_df).drop("user_id", "profile_views")
        self.warehouse.load(
            self.target, changed_profile_days(self.warehouse, self.name, pulls)
        )
