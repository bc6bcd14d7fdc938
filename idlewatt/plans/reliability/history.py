"""Change history of capacity ratings, plant names and fleet membership, derived from daily rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    posexplode,
    row_number,
    when,
)

from idlewatt.feeds import PLANT_KEY, UNIT
from idlewatt.operators.daily import drop_null_keys, build_slot_array, daily_window
from idlewatt.operators.day_masks import build_month_masks
from idlewatt.parameters import Day
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

INACTIVITY_THRESHOLD_DAYS = 30


def capacity_changes(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return every change in a unit's rated capacity: uprates, derates and seasonal ratings."""
    return detect_capacity_changes(Warehouse(spark, data_dir).units(start, end))


def detect_capacity_changes(units_df: DataFrame) -> DataFrame:
    """Compare each day's capacity with the unit's previous non-null value, regardless of gaps."""
    intervals_df = build_value_intervals(units_df, UNIT, "capacity", "max")
    unit_window = Window.partitionBy(*UNIT).orderBy("first_day")
    changes_df = intervals_df.select(
        *UNIT,
        col("first_day").alias("period"),
        lag("last_day").over(unit_window).alias("previous_day"),
        lag("capacity").over(unit_window).alias("old_capacity_mw"),
        col("capacity").alias("new_capacity_mw"),
    )
    direction = when(expr("new_capacity_mw > old_capacity_mw"), "up").otherwise("down")
    return changes_df.filter(col("previous_day").isNotNull()).withColumn(
        "direction", direction
    )


def plant_name_history(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return each plant's names with their effective date ranges."""
    return build_name_history(Warehouse(spark, data_dir).plants(start, end))


def build_name_history(plants_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history. Any name change, including a revert, starts a new interval."""
    plant_window = Window.partitionBy("facility").orderBy("first_day")
    return build_value_intervals(plants_df, PLANT_KEY, "facilityName", "min").select(
        "facility",
        row_number().over(plant_window).alias("spell_no"),
        "facilityName",
        "first_day",
        "last_day",
        lead("first_day").over(plant_window).isNull().alias("is_current"),
    )


def fleet_changes(
    spark: SparkSession, data_dir: str, *, silent_days: int = INACTIVITY_THRESHOLD_DAYS
) -> DataFrame:
    """Return units that joined the fleet or stopped reporting (retired or dropped by the feed)."""
    return detect_fleet_changes(Warehouse(spark, data_dir).units(), silent_days)


def detect_fleet_changes(
    units_df: DataFrame, silent_days: int = INACTIVITY_THRESHOLD_DAYS
) -> DataFrame:
    """Emit a ``joined`` event on each unit's first day and a ``left`` event on its last.

    An event is kept only if other units reported more than ``silent_days`` before the first day
    or after the last day, respectively.
    """
    lifespans_df = materialize(
        drop_null_keys(units_df, UNIT)
        .groupBy(*UNIT)
        .agg(
            F.min("period").alias("joined"),
            F.max("period").alias("left"),
            F.max("capacity").alias("max_capacity_mw"),
        )
    )
    first_day, last_day = (
        lifespans_df.select(bound).scalar()
        for bound in (F.min("joined"), F.max("left"))
    )
    boundary_day = when(col("change") == "joined", first_day).otherwise(last_day)
    return (
        lifespans_df.unpivot(
            [*UNIT, "max_capacity_mw"], ["joined", "left"], "change", "period"
        )
        .filter(F.abs(datediff("period", boundary_day)) > silent_days)
        .select(*UNIT, "change", "period", "max_capacity_mw")
    )


def build_value_intervals(
    df: DataFrame, key_cols: Sequence[str], value_col: str, agg_func: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into ``first_day`` to ``last_day`` intervals.

    ``agg_func`` (``min`` or ``max``) resolves days with multiple values. Days with no value are
    skipped. Values rarely change, so each month is shuffled as one day bitmask per value, and only
    days that differ from an adjacent day reach the window function.
    """
    daily_values = build_slot_array(
        f"{agg_func}(if(getbit(reported, {{slot}}) = 1, {value_col}, NULL))"
    )
    monthly_df = (
        build_month_masks(df, [*key_cols, value_col])
        .groupBy(*key_cols, "month")
        .agg(daily_values.alias("days"))
    )
    boundaries_df = (
        monthly_df.select("*", posexplode("days").alias("slot", value_col))
        .filter(
            f"NOT ({value_col} <=> get(days, slot - 1) AND {value_col} <=> get(days, slot + 1))"
        )
        .filter(col(value_col).isNotNull())
        .select(*key_cols, date_add("month", "slot").alias("period"), value_col)
    )
    key_window = daily_window(key_cols)
    has_changed = col(value_col) != lag(value_col).over(key_window)
    return (
        boundaries_df.withColumn("spell", count_if(has_changed).over(key_window))
        .groupBy(*key_cols, "spell", value_col)
        .agg(F.min("period").alias("first_day"), F.max("period").alias("last_day"))
        .drop("spell")
    )
