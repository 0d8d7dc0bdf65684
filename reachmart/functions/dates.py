"""Helpers for ISO 8601 dates, timestamps and durations, and for integer date keys."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.numbers import sum_columns
from reachmart.functions.text import as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?)(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?\z"

# An ISO 8601 duration in whole days, hours, minutes and seconds, and the number of seconds per unit.
_DURATION_PATTERN = r"\AP(?:([0-9]{1,9})D)?(?:T(?:([0-9]{1,9})H)?(?:([0-9]{1,9})M)?(?:([0-9]{1,9})S)?)?\z"
_UNIT_SECONDS = (86400, 3600, 60, 1)

_HOUR_MICROS = 3_600_000_000


def parse_date(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; null if invalid. A plain cast would also accept ``2025-03``."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_month(text: Column | str) -> Column:
    """Parse ``yyyy-MM`` as the first day of that month; null if invalid."""
    return parse_date(F.concat(text, F.lit("-01")))


def written_date(text: Column | str) -> Column:
    """Extract the local date from a timestamp string, without time zone conversion."""
    return parse_date(F.substring(text, 1, 10))


def parse_instant(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm]``; null if invalid. The offset defaults to UTC."""
    local_time = F.concat(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    offset = F.replace(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 2), F.lit(":"), F.lit("")
    ).try_cast("int")
    offset = F.coalesce(offset, F.lit(0))
    return local_time - F.make_dt_interval(
        hours=(offset / 100).cast("int"), mins=offset % 100
    )


def duration_seconds(text: Column | str) -> Column:
    """Convert a duration such as ``P1DT2H3M4S`` to seconds; null for weeks, months, fractions or invalid input."""
    parts = [
        F.regexp_extract(text, _DURATION_PATTERN, group).try_cast("bigint") * seconds
        for group, seconds in enumerate(_UNIT_SECONDS, start=1)
    ]
    return F.when(as_column(text).rlike(_DURATION_PATTERN), sum_columns(*parts))


def month_key(date_col: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMM`` key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column | str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date."""
    key = as_column(key)
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def create_date_keys_df(
    spark: SparkSession, keys: Collection[int], column_name: str = "date_id"
) -> DataFrame:
    """Create a single-column DataFrame of ``yyyyMMdd`` keys."""
    key_array = F.expr(f"array({', '.join(map(str, sorted(keys)))})").cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        F.explode(key_array).alias(column_name)
    )


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive; null if ``end`` is before ``start``."""
    return F.when(as_column(start) <= as_column(end), F.sequence(start, end))


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from the start month through the end month; null if the range is empty."""
    start, end = month_start(start), month_start(end)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def to_utc_wall_clock(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def utc_hour_start(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def instant_argument(value: datetime | str) -> datetime:
    """Normalize a job's timestamp argument to UTC. Invalid strings raise ``ValueError``; no offset means UTC."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
