"""Numeric parsing, and ratios that are independent of summation order."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reachmart.functions.text import as_column

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"

# No daily or per-campaign metric is this large; such a value indicates bad source data.
MAGNITUDE_LIMIT = 1e12


def parse_number(text: Column | str) -> Column:
    """Parse a number such as ``12.7``, `` 7 `` or ``1e2`` as a double; null for ``NaN``, ``1,204`` and the like."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(
        (F.abs(value) < MAGNITUDE_LIMIT) & text.rlike(_DECIMAL_PATTERN), value
    )


def parse_count(text: Column | str) -> Column:
    """Parse with ``parse_number`` and truncate toward zero."""
    return parse_number(text).cast("bigint")


def parse_digits(text: Column | str) -> Column:
    """Parse a digits-only string, such as a lifetime counter, as a bigint; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_count(value: Column | str) -> Column:
    """Truncate a number toward zero, treating null as 0."""
    return or_zero(as_column(value).cast("bigint"))


def sum_columns(*columns: Column | str) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def sum_aggregates(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def array_size_or_zero(array: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return or_zero(F.array_size(array))


def round_half_even(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimal places by scaling it, rounding half to even and scaling back.

    This matches array libraries. ``bround`` uses the decimal representation and can differ, e.g. on 0.575.
    """
    factor = float(10**scale)
    return F.rint(value * factor) / factor + 0.0  # Adding zero normalizes -0.0 to 0.0


def exact_ratio(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType
) -> Column:
    """Return the exact quotient of integers or decimals, rounded half away from zero.

    The result is null on division by zero or overflow. Plain decimal division would be rounded once by
    Spark and again by the cast, so the quotient is first truncated to one extra decimal place instead.
    """
    scale = result_type.scale + 1
    scaled = as_column(numerator) * F.lit(Decimal(10**scale))
    quotient = F.try_divide(
        scaled - F.try_mod(scaled, denominator), denominator
    ).try_cast("decimal(28,0)")
    return (quotient * F.lit(Decimal(1).scaleb(-scale))).try_cast(result_type)


def weighted_sums(
    value: Column | str, weight: Column | str, scale: int
) -> tuple[Column, Column]:
    """Return a weighted mean's numerator and denominator, exact for values with up to ``scale`` decimal places.

    Rows with a null value or without a positive weight are excluded from both.
    """
    value = as_column(value)
    weight = as_column(weight)
    weight = F.when(value.isNotNull() & (weight > 0), weight)
    return F.sum(
        value.cast(DecimalType(13 + scale, scale)) * weight.cast("decimal(12,0)")
    ), F.sum(weight)


def weighted_mean(value: Column | str, weight: Column | str, scale: int) -> Column:
    """Compute the weighted mean at full double precision; null if there are no valid rows.

    The first ``scale`` decimal places are summed exactly and only the residuals are summed as doubles, so the
    effect of summation order is negligible.
    """
    value = as_column(value)
    weight = as_column(weight)
    weighted_sum, total_weight = weighted_sums(value, weight, scale)
    residual = value.cast("double") - value.cast(DecimalType(13 + scale, scale)).cast(
        "double"
    )
    return (
        weighted_sum.cast("double") + F.sum(F.when(weight > 0, residual * weight))
    ) / total_weight
