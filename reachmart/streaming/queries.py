"""Run each streaming job over an existing raw table, writing to a new warehouse in the shared scratch space.

The table is replayed in several micro-batches, in arbitrary order, and the stored result is returned.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reachmart.defaults import AS_OF, EMAIL_CUTOFF
from reachmart.sources.raw import RawTables
from reachmart.streaming.email import EmailMonthly
from reachmart.streaming.social import FollowerChange, PostWeekly
from reachmart.warehouse.store import Warehouse
