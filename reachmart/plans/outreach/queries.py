"""Outreach results by name. Each takes a session and the folder of raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachmart.defaults import SECOND_LOAD_FROM
from reachmart.operators.joins import lookup
from reachmart.operators.upsert import first_load
from reachmart.sources.raw import RawTables
from reachmart.warehouse.store import Warehouse
from reachmart.warehouse.tables import OUTREACH_ACCOUNT_DIM, OUTREACH_CAMPAIGN_DIM
