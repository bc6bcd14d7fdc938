"""Parse feed strings into typed values. Malformed input yields null and never fails a job.

Spark's casts are more lenient than the feed formats (they accept ``"3d"`` as a number and
``"2026-3"`` as a date), so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from idlewatt.functions import ColumnOrName, column
from idlewatt.functions.numeric import is_finite

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    text = column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, allowing sign, exponent and surrounding spaces."""
    text = column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an integer-valued decimal string as a long: ``"1.0"`` yields 1 and ``"1.5"`` null."""
    text = column(text)
    number = parse_number(text)
    long_from_double = when(F.abs(number) < 2.0**63, number.try_cast("long"))
    return when(number % 1 == 0, coalesce(text.try_cast("long"), long_from_double))
