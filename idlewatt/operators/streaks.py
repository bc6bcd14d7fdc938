"""Longest streaks of consecutive offline rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    lit,
    when,
)

from idlewatt.functions.dates import month_start
from idlewatt.functions.readings import all_not_null, is_offline
from idlewatt.operators.day_masks import day_bit, day_mask_where, subtract_mask


def find_longest_offline_streaks(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the key columns and longest streak (``streak_days``) of each group with offline rows.

    A streak counts consecutive offline rows ordered by period, then outage, nulls last. Date gaps
    do not break a streak and duplicate rows each count; a zero, negative or null outage breaks it.

    This avoids sorting the input rows. Within a day, zero or negative outages sort before the
    offline rows and null outages after them, so it is enough to aggregate a row count per offline
    day and two bitmasks of break days per month. Offline days with the same cumulative break
    count belong to the same streak.
    """
    if not key_columns:
        raise ValueError("streaks need at least one grouping column")

    # Rows with a null period sort last and are treated as a single day in a null month.
    period_bit = coalesce(day_bit("period"), lit(1))
    offline_day = when(is_offline(), period_bit).alias("_day")
    summary_df = (
        df.filter(all_not_null(key_columns))
        .groupBy(*key_columns, month_start("period").alias("_month"), offline_day)
        .agg(
            count("*").alias("_rows"),
            day_mask_where(col("outage") <= 0, period_bit).alias("_early"),
            day_mask_where(col("outage").isNull(), period_bit).alias("_late"),
        )
    )

    running_window = Window.partitionBy(*key_columns).orderBy(asc_nulls_last("_month"))
    month_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    day = col("_day")
    cumulative_breaks = F.sum(bit_count("_early") + bit_count("_late")).over(
        running_window
    )
    remaining_early = bit_count(
        subtract_mask(F.max("_early").over(month_window), day * 2 - 1)
    )
    remaining_late = bit_count(
        subtract_mask(F.max("_late").over(month_window), day - 1)
    )
    return (
        summary_df.withColumn(
            "_breaks", cumulative_breaks - remaining_early - remaining_late
        )
        .filter(day.isNotNull())
        .groupBy(*key_columns, "_breaks")
        .agg(F.sum("_rows").alias("_length"))
        .groupBy(*key_columns)
        .agg(F.max("_length").alias("streak_days"))
    )
