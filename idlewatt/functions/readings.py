"""Column expressions that classify readings by outage status and severity."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, when

from idlewatt.functions import ColumnOrName, column

# Inclusive lower bound of each severity band, in percent, most severe first.
BAND_LOWER_BOUNDS = {"hi": 50, "mid": 10, "lo": 0}
FULL_OUTAGE_PERCENT = 100


def is_offline() -> Column:
    """Check that the outage is positive. Partial outages count as offline."""
    return col("outage") > 0


def is_online() -> Column:
    """Check that the outage is zero. A null or negative outage is neither online nor offline."""
    return col("outage") == 0


def severity(percent: ColumnOrName) -> Column:
    """Map a percentage to its severity band, or null if it is negative, null or NaN."""
    percent = column(percent)
    band = when(isnan(percent), None)
    for name, lower_bound in BAND_LOWER_BOUNDS.items():
        band = band.when(percent >= lower_bound, name)
    return band


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))
