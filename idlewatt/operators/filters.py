"""Row filters and labels. None requires a shuffle, and filters push down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from idlewatt.functions import ColumnOrName, column
from idlewatt.functions.dates import day_literal
from idlewatt.functions.readings import severity
from idlewatt.parameters import Day, parse_optional_date


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark orders NaN above all numbers."""
    exprs = (
        f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs)


def is_in_date_range(
    start: Day = None, end: Day = None, date_col: ColumnOrName = "period"
) -> Column:
    """Check whether a date is within optional, inclusive bounds. A null date fails any bound."""
    condition = lit(True)
    if start := parse_optional_date(start, "start"):
        condition &= column(date_col) >= day_literal(start)
    if end := parse_optional_date(end, "end"):
        condition &= column(date_col) <= day_literal(end)
    return condition


def filter_by_date_range(
    df: DataFrame, start: Day = None, end: Day = None, date_col: ColumnOrName = "period"
) -> DataFrame:
    """Keep the rows that satisfy :func:`is_in_date_range`."""
    return df.filter(is_in_date_range(start, end, date_col))


def filter_by_plant(df: DataFrame, facility: str | int | None) -> DataFrame:
    """Filter to one plant if an id is given. Ids are strings, so ``"046"`` is not ``"46"``."""
    if facility is None or facility == "":
        return df
    if "facility" not in df.columns:
        raise ValueError(
            "these rows have no plant column, so they cannot be filtered by plant"
        )
    return df.filter(col("facility") == str(facility))


def with_severity_bands(df: DataFrame) -> DataFrame:
    """Add ``NAME_band`` for ``percentOutage`` and column names containing pct or contribution."""
    percent_cols = [
        name
        for name in df.columns
        if name == "percentOutage" or "pct" in name or "contribution" in name
    ]
    return df.select(
        "*",
        *(
            severity(col(name).try_cast("double")).alias(f"{name}_band")
            for name in percent_cols
        ),
    )
