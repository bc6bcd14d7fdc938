"""Date buckets and labels. It is cheaper to group by the bucket and format the label afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_format, lit, lpad, make_date, trunc

from idlewatt.functions import ColumnOrName, column

DAYS_PER_YEAR = 365.25


def day_literal(date: dt.date) -> Column:
    """Build a date literal from an ISO string to avoid time zone and calendar shifts."""
    return lit(date.isoformat()).cast("date")


def iso_day(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return column(date).cast("string")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, for use as a month key."""
    return trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date, "yyyy-MM")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential calendar month index, for range frames and lags."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return make_date((column(index) / 12).cast("int"), column(index) % 12 + 1, lit(1))


def rollup_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Label a level of a year/month rollup as ``YYYY-MM``, ``YYYY`` or ``all``."""
    return coalesce(
        month_label(month), lpad(column(year).cast("string"), 4, "0"), lit("all")
    )
