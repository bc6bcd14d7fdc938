"""Rounding, percentages, and sums that are independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from idlewatt.functions import ColumnOrName, column

# Only magnitudes in this range are summed as decimals, to prevent overflow at any row count.
DECIMAL_RANGE = (1e-6, 1e12)
DECIMAL_TYPE = "decimal(26,12)"
HOURS_PER_DAY = 24


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def round_scaled(value: ColumnOrName, decimals: int) -> Column:
    """Scale a double, round half to even and scale back, matching NumPy and pandas.

    ``round`` and ``bround`` use the decimal representation and differ on values such as 2.675.
    """
    scale = 10.0**decimals
    return rint(column(value) * scale) / scale


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total * 100``, or null if the total is zero or null."""
    return try_divide(part, total) * 100


def share_pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return :func:`percent_of` rounded to two decimals for reporting."""
    return round_scaled(percent_of(part, total), 2)


def as_decimal(value: ColumnOrName) -> Column:
    """Cast a double to a 12-place decimal via its string form; null outside ``DECIMAL_RANGE``.

    Most readings are zero, which is out of range, so they skip the expensive cast.
    """
    return when(F.abs(value).between(*DECIMAL_RANGE), column(value).cast(DECIMAL_TYPE))


def is_outside_decimal_range(value: ColumnOrName) -> Column:
    """Return nonzero values that :func:`as_decimal` excludes (tiny, huge, infinite), else null."""
    return when(
        (column(value) != 0) & ~F.abs(value).between(*DECIMAL_RANGE), column(value)
    )


def exact_sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a double column, returning 0 if there are no non-null values.

    Values in ``DECIMAL_RANGE`` are summed as decimals, which is exact in any order, and the rest
    as doubles. The result is null if both positive and negative infinity are present.
    """
    decimal_sum = zeroifnull(F.sum(as_decimal(value)).cast("double"))
    return nanvl(
        decimal_sum + zeroifnull(F.sum(is_outside_decimal_range(value))), lit(None)
    )


def exact_sum(value: ColumnOrName) -> Column:
    """Sum like :func:`exact_sum_or_zero`, but return null if there are no non-null values."""
    return when(count(value) > 0, exact_sum_or_zero(value))


def exact_mean(value: ColumnOrName) -> Column:
    """Average a double column, rounding half to even to two decimals; null if it has no values."""

    def rounded_mean(total: Column) -> Column:
        return bround(try_divide(total, count(value)), 2).cast("double")

    all_in_range = F.sum(is_outside_decimal_range(value)).isNull()
    decimal_sum = zeroifnull(F.sum(as_decimal(value)))
    return when(all_in_range, rounded_mean(decimal_sum)).otherwise(
        rounded_mean(exact_sum_or_zero(value))
    )


def megawatt_hours(megawatt_days: ColumnOrName) -> Column:
    """Convert a sum of daily outages from megawatt-days to megawatt-hours."""
    exact_mwh = (as_decimal(megawatt_days) * HOURS_PER_DAY).cast("double")
    return coalesce(exact_mwh, column(megawatt_days) * HOURS_PER_DAY)


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
