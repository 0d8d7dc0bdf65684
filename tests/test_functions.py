from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reachmart.functions import dates, numbers, text
from reachmart.plans.calendar import build_calendar_between
from reachmart.plans.video.catalogue import content_length, content_length_dim
from tests.compare import rows
from tests.landed import at, make_df


@pytest.fixture(scope="module")
def mapped(spark):
    """Return a helper that applies a column function to each input and returns an input-to-result dict."""

    def apply(column_func, cases, data_type="string"):
        return dict(
            rows(
                make_df(spark, f"x {data_type}", [(case,) for case in cases]).select(
                    "x", column_func(F.col("x"))
                )
            )
        )

    return apply


def test_parse_count_accepts_only_decimal_numbers(mapped):
    valid = {
        "12": 12,
        "12.7": 12,
        "-1.9": -1,
        "1e3": 1000,
        " 7 ": 7,
        "+.5E1": 5,
        "999999999999": 999999999999,
    }
    invalid = dict.fromkeys(
        [
            "x",
            "",
            None,
            "NaN",
            "Infinity",
            "1,204",
            "1.2K",
            "5d",
            "0x1p3",
            "7\n",
            "\t7",
            "1e12",
            "٣",
        ]
    )
    assert mapped(numbers.parse_count, valid | invalid) == valid | invalid


def test_parse_digits_accepts_only_digits(mapped):
    cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "-1", " 1", "1.0", "1\n", "", None]
    )
    assert mapped(numbers.parse_digits, cases) == cases


def test_round_half_even_matches_numpy(mapped):
    values = [thousandths / 1000 for thousandths in range(-3000, 3000, 5)]
    assert mapped(lambda x: numbers.round_half_even(x, 2), values, "double") == {
        x: np.round(x, 2) for x in values
    }


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1)),
        min_size=20,
    )
)
def test_exact_ratio_matches_fractions(spark, pairs):
    def reference_ratio(numerator: int, denominator: int) -> Decimal | None:
        if (
            denominator == 0
            or (
                unscaled := int(
                    abs(Fraction(numerator, denominator)) * 10_000 + Fraction(1, 2)
                )
            )
            >= 10**18
        ):
            return None
        return Decimal(unscaled if numerator * denominator > 0 else -unscaled) / 10_000

    # The last ratio is so close below a rounding midpoint that decimal division would incorrectly round it up.
    pairs = [
        *pairs,
        (1, 20_000),
        (-1, 20_000),
        (5, 0),
        (10**14, 1),
        (10**14, 2 * 10**18 + 1),
    ]
    ratio = numbers.exact_ratio("a", "b", DecimalType(18, 4))
    ratios_df = make_df(spark, "a bigint, b bigint", pairs).withColumn("ratio", ratio)
    assert rows(ratios_df) == sorted((a, b, reference_ratio(a, b)) for a, b in pairs)


def test_weighted_mean_excludes_invalid_rows_from_denominator(spark):
    records = [(1, 0.5, 100), (1, 0.1, 300), (1, None, 600), (1, 0.9, -5), (2, 0.9, 0)]
    means_df = (
        make_df(spark, "k int, v double, w bigint", records)
        .groupBy("k")
        .agg(numbers.weighted_mean("v", "w", 12))
    )
    assert rows(means_df) == [(1, 0.2), (2, None)]


def test_duration_parsing_and_bucketing(spark, mapped):
    seconds = {
        "PT59S": 59,
        "PT1M": 60,
        "PT10M": 600,
        "PT10M1S": 601,
        "P1DT2H3M4S": 93784,
        "P0D": 0,
        "P": 0,
        "PT": 0,
    }
    seconds |= dict.fromkeys(
        ["P1W", "P1M", "PT1.5S", "pt1s", " PT1S", "PT1S\n", "PT1234567890S", "", None]
    )
    assert mapped(dates.duration_seconds, seconds) == seconds
    buckets = {
        0: "short",
        59: "short",
        60: "medium",
        600: "medium",
        601: "long",
        None: None,
    }
    assert mapped(content_length, buckets, "bigint") == buckets
    assert dict(rows(content_length_dim(spark))) == {
        "short": "<= 59 seconds",
        "medium": "60–600 seconds",
        "long": "> 600 seconds",
    }


def test_dates_and_months_are_parsed_strictly(mapped):
    days = {"2024-02-29": date(2024, 2, 29)}
    days |= dict.fromkeys(
        [
            "2025-02-29",
            "2025-03",
            "2025-3-01",
            "2025-03-01 ",
            "0000-01-01",
            "total",
            None,
        ]
    )
    assert mapped(dates.parse_date, days) == days
    months = {"2025-01": date(2025, 1, 1), "2025-1": None, "2025-13": None, None: None}
    assert mapped(dates.parse_month, months) == months


def test_timestamp_parsing_respects_offset_and_defaults_to_utc(mapped):
    valid = [
        "2025-01-31T23:30:00-05:00",
        "2025-01-01T00:00:00.5+05:45",
        "2025-01-01T00:00:00-00:30",
        "2025-03-09T02:30:00Z",
    ]
    cases = {case: at(case) for case in valid} | {
        "2025-03-09T02:30:00": at("2025-03-09T02:30:00Z")
    }
    cases |= dict.fromkeys(
        ["2025", "2025-01-01", "2025-02-30T00:00:00Z", "2025-01-01T24:00:00Z", "", None]
    )
    assert mapped(dates.parse_instant, cases) == cases
    assert mapped(dates.written_date, valid[:1]) == {valid[0]: date(2025, 1, 31)}


def test_parse_flag(mapped):
    cases = dict.fromkeys(["True", " YES ", "t", "y\n", "1"], True)
    cases |= dict.fromkeys(["False", "0", "maybe", "1.0"], False)
    assert mapped(text.parse_flag, [*cases, None]) == cases | {None: None}


def test_tags_are_split_trimmed_lowercased_and_deduplicated(mapped):
    assert mapped(text.split_tags, [" Café,CAFÉ ,,b c"]) == {
        " Café,CAFÉ ,,b c": ["café", "b c"]
    }


def test_only_well_formed_json_objects_are_parsed(spark):
    # Synthetic bodies that are truncated, have trailing content or are not valid JSON objects.
    invalid = [
        '{"id":"a","n":1',
        '{"id":"a"} x',
        '{"id":"a"}]',
        '{"id":"a"},{"id":"b"}',
        '[{"id":"a"}]',
        "{'id':'a'}",
    ]
    invalid += [
        '{"id":"a","n":NaN}',
        '{"id":"a","n":{"x":}}',
        "<html>busy</html>",
        "null",
        "",
        None,
    ]
    valid = ['{"id":"a"}', ' {\n"id": "a",\n"extra": [1, {}]}\n']
    parsed_df = make_df(
        spark, "x string", [(body,) for body in invalid + valid]
    ).withColumn("parsed", text.parse_json_object("x", "id string, n string"))
    assert dict(rows(parsed_df.select("x", "parsed.id"))) == dict.fromkeys(
        invalid
    ) | dict.fromkeys(valid, "a")


def test_calendar_matches_standard_library(spark):
    start_date = date(2019, 12, 20)
    end_date = date(2030, 1, 10)
    holidays = {
        (1, 1): "New Year's Day",
        (7, 4): "Independence Day",
        (11, 11): "Veterans Day",
        (12, 25): "Christmas Day",
    }

    def build_expected_row(day: date) -> tuple:
        monday = day - timedelta(day.weekday())
        holiday = holidays.get((day.month, day.day))
        date_fields = (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
        )
        week_fields = (
            int(f"{day:%U}"),
            day.isocalendar().week,
            monday,
            monday + timedelta(6),
        )
        return (
            *date_fields,
            *week_fields,
            day.day,
            day.isoweekday(),
            f"{day:%A}",
            day.isoweekday() > 5,
            bool(holiday),
            holiday,
        )

    days = [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]
    assert rows(build_calendar_between(spark, start_date, end_date)) == list(
        map(build_expected_row, days)
    )
    assert build_calendar_between(spark, end_date, start_date).isEmpty()
    assert (
        build_calendar_between(spark, start_date, end_date, holidays={})
        .filter("is_holiday")
        .isEmpty()
    )
