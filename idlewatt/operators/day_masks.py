"""Daily boolean flags packed into one bitmask per key and month.

Bit 0 is the first day of the month. Masks are combined map-side with bitwise OR, which removes
duplicates and packs up to 31 days into one shuffled row. Adjacent days are compared with bit
shifts, and days are counted with bit counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    expr,
    getbit,
    lag,
    last_day,
    lead,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

from idlewatt.functions import ColumnOrName, column
from idlewatt.functions.dates import month_start
from idlewatt.functions.readings import BAND_LOWER_BOUNDS
from idlewatt.operators.daily import (
    drop_null_keys,
    daily_window,
    pack_months,
    unpack_months,
)

# When month boundaries are irrelevant, masks use all 64 bits and a row spans several masks.
MASK_DAYS = 64
SPAN_DAYS = 8 * MASK_DAYS


def day_bit(day: ColumnOrName) -> Column:
    """Return a mask with only the bit for this day of the month set."""
    return call_function("shiftleft", lit(1).cast("long"), dayofmonth(day) - 1)


def day_mask_where(condition: Column, bit: Column) -> Column:
    """Aggregate rows into a mask of the days on which any row meets the condition."""
    return bit_or(when(condition, bit).otherwise(0))


def intersect_masks(mask: ColumnOrName, other: ColumnOrName) -> Column:
    """Return a mask of the days set in both masks."""
    return column(mask).bitwiseAND(column(other))


def subtract_mask(mask: ColumnOrName, other: ColumnOrName) -> Column:
    """Return a mask of the days set in ``mask`` but not in ``other``."""
    return column(mask).bitwiseAND(bitwise_not(other))


def mask_contains(mask: ColumnOrName, day: ColumnOrName) -> Column:
    """Check whether a day's bit is set in the mask for its month."""
    return getbit(mask, dayofmonth(day) - 1) == 1


def last_day_in_mask(mask: ColumnOrName) -> Column:
    """Return the latest date set in a mask for the row's ``month``, or null if it is empty."""
    return when(column(mask) != 0, date_add("month", length(F.bin(mask)) - 1))


def build_month_masks(
    df: DataFrame, key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return one row per key and ``month``, with ``reported`` and a mask per named condition."""
    return pack_months(df, key, **conditions)


def compute_partial_key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return partial counts in ``keys`` that sum to the distinct non-null keys per ``period``.

    Each key is shuffled once per span of days. Identical masks are counted before unpacking.
    """
    epoch_day = unix_date("period")
    offset = col("_place")
    offsets_df = drop_null_keys(df, key).withColumn(
        "_place", pmod(epoch_day, lit(SPAN_DAYS))
    )
    bit = call_function("shiftleft", lit(1).cast("long"), offset % MASK_DAYS)
    masks = (
        day_mask_where(offset.between(start, start + MASK_DAYS - 1), bit)
        for start in range(0, SPAN_DAYS, MASK_DAYS)
    )
    spans_df = offsets_df.groupBy(*key, (epoch_day - offset).alias("span")).agg(
        array(*masks).alias("masks")
    )
    return (
        spans_df.select("span", posexplode("masks").alias("part", "mask"))
        .groupBy((col("span") + col("part") * MASK_DAYS).alias("first"), "mask")
        .count()
        .withColumn("slot", explode(sequence(lit(0), lit(MASK_DAYS - 1))))
        .filter("getbit(mask, slot) = 1")
        .selectExpr("date_from_unix_date(first + slot) AS period", "count AS keys")
    )


def pack_identical_readings(df: DataFrame) -> DataFrame:
    """Pack identical readings in a ``month`` into one row with a mask of the ``reported`` days."""
    group_cols = [name for name in df.columns if name != "period"]
    return df.groupBy(*group_cols, month_start("period").alias("month")).agg(
        coalesce(bit_or(day_bit("period")), lit(1)).alias("reported")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Compute ``distinct`` for daily rows, shuffling a month's identical readings as one row."""
    group_cols = [name for name in df.columns if name != "period"]
    return unpack_months(pack_identical_readings(df), group_cols).select(*df.columns)


def subtract_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute ``subtract`` for daily rows in one shuffle, packing identical readings by month."""
    group_cols = [name for name in df.columns if name != "period"]
    tagged_df = df.withColumn("_known", lit(False))
    tagged_df = tagged_df.unionByName(
        existing_df.select(*df.columns, lit(True).alias("_known"))
    )
    is_existing = col("_known")
    bit = coalesce(day_bit("period"), lit(1))
    packed_df = tagged_df.groupBy(
        *group_cols, month_start("period").alias("month")
    ).agg(
        subtract_mask(
            day_mask_where(~is_existing, bit), day_mask_where(is_existing, bit)
        ).alias("reported")
    )
    return unpack_months(packed_df.filter("reported <> 0"), group_cols).select(
        *df.columns
    )


def build_band_masks(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build one mask per severity band. A day with several rows gets the most severe band."""
    conditions = {
        band: col("percentOutage") >= threshold
        for band, threshold in BAND_LOWER_BOUNDS.items()
    }
    bands = list(BAND_LOWER_BOUNDS)
    exclusive_masks = {
        lower: subtract_mask(lower, higher) for higher, lower in zip(bands, bands[1:])
    }
    return build_month_masks(df, key, **conditions).withColumns(exclusive_masks)


def monthly_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and ordered by month."""
    return Window.partitionBy(*key).orderBy("month")


def lag_mask(mask: str, key: Sequence[str]) -> Column:
    """Return a mask of the days in the month whose previous calendar day is set in ``mask``."""
    window = monthly_window(key)
    prev_month_end = date_sub("month", 1)
    has_prev_month = lag("month").over(window) == month_start(prev_month_end)
    carry_bit = when(
        has_prev_month & mask_contains(lag(mask).over(window), prev_month_end), 1
    ).otherwise(0)
    return shiftleft(subtract_mask(mask, day_bit(last_day("month"))), 1).bitwiseOR(
        carry_bit
    )


def lead_mask(mask: str, key: Sequence[str]) -> Column:
    """Return a mask of the days in the month whose next calendar day is set in ``mask``."""
    window = monthly_window(key)
    next_month = add_months("month", 1)
    has_next_month = lead("month").over(window) == next_month
    has_carry = has_next_month & mask_contains(lead(mask).over(window), next_month)
    carry_bit = when(has_carry, day_bit(last_day("month"))).otherwise(0)
    return shiftright(mask, 1).bitwiseOR(carry_bit)


def find_mask_runs(masks_df: DataFrame, key: Sequence[str], mask: str) -> DataFrame:
    """Return the ``start_day`` and ``end_day`` of each run of consecutive days in the mask."""
    boundaries_df = masks_df.withColumns(
        {
            "starts": subtract_mask(mask, lag_mask(mask, key)),
            "ends": subtract_mask(mask, lead_mask(mask, key)),
        }
    )
    packed_df = boundaries_df.withColumn("reported", expr("starts | ends")).filter(
        "reported <> 0"
    )
    next_boundary = lead("period").over(daily_window(key))
    end_day = when(mask_contains("ends", "period"), col("period")).otherwise(
        next_boundary
    )
    return (
        unpack_months(packed_df, [*key, "starts", "ends"])
        .withColumn("end_day", end_day)
        .filter(mask_contains("starts", "period"))
        .select(*key, col("period").alias("start_day"), "end_day")
    )
