"""Named LinkedIn and Facebook queries. Each takes a SparkSession and the raw table directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.defaults import SECOND_LOAD_FROM
from reachmart.operators.upsert import first_load
from reachmart.plans.social import facts
from reachmart.session import run_concurrently
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import Warehouse
from reachmart.warehouse.table import Table
from reachmart.warehouse.tables import LINKEDIN_ACCOUNT_DIM, LINKEDIN_CONTENT_DIM


def linkedin_account_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily followers, net change since the previous observed day, and profile views per LinkedIn account."""
    return facts.linkedin_account_daily(RawTables(spark, folder))


def linkedin_post_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily LinkedIn post metrics. Engagements are the sum of likes, comments, shares, reposts and clicks."""
    return facts.linkedin_post_daily(RawTables(spark, folder))


def linkedin_post_rank_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten and bottom ten posts per LinkedIn account and week for each of five metrics."""
    return facts.rank_linkedin_posts_weekly(linkedin_post_daily(spark, folder))


def facebook_page_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily followers, net change since the previous observed day, and profile views per Facebook page."""
    return facts.facebook_page_daily(RawTables(spark, folder))


def facebook_post_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily Facebook post metrics. Engagements are the sum of reactions, comments, shares and clicks."""
    return facts.facebook_post_daily(RawTables(spark, folder))


def facebook_post_rank_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten and bottom ten posts per Facebook page and week for each of five metrics."""
    return facts.rank_facebook_posts_weekly(facebook_post_daily(spark, folder))
