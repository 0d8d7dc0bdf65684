"""Calendar dimension shared by all platforms."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.dates import date_key, date_range, week_start

# Fixed-date holidays, keyed by MM-dd.
HOLIDAYS = {
    "01-01": "New Year's Day",
    "07-04": "Independence Day",
    "11-11": "Veterans Day",
    "12-25": "Christmas Day",
}


def build_calendar(
    date_bounds: DataFrame, holidays: Mapping[str, str] = HOLIDAYS
) -> DataFrame:
    """Return one row per day from ``first_day`` through ``last_day`` of the single-row ``date_bounds``.

    Includes three week conventions: ``week_of_year`` is zero-based with weeks starting on Sunday,
    ``iso_week`` follows ISO 8601, and the week start and end dates are Monday and Sunday.
    """
    day = F.col("date")
    holiday_name = F.lit(None).cast("string")
    for month_and_day, name in holidays.items():
        holiday_name = F.when(
            F.date_format(day, "MM-dd") == month_and_day, name
        ).otherwise(holiday_name)
    return date_bounds.select(
        F.explode(date_range("first_day", "last_day")).alias("date")
    ).select(
        date_key(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        ((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)
        .cast("int")
        .alias("week_of_year"),
        F.weekofyear(day).alias("iso_week"),
        week_start(day).alias("week_start_date"),
        F.date_add(week_start(day), 6).alias("week_end_date"),
        F.dayofmonth(day).alias("day_of_month"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        holiday_name.isNotNull().alias("is_holiday"),
        holiday_name.alias("holiday_name"),
    )


def build_calendar_between(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    holidays: Mapping[str, str] = HOLIDAYS,
) -> DataFrame:
    date_bounds = spark.range(1, numPartitions=1).select(
        F.lit(start_date).alias("first_day"), F.lit(end_date).alias("last_day")
    )
    return build_calendar(date_bounds, holidays)
