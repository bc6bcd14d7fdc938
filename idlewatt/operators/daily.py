"""Daily time series: deduplication by key and day, and runs of consecutive days.

A stored key can have any number of duplicates. Aggregating to one value per day first, which
happens map-side, bounds the rows per key by the number of calendar days. Windows partitioned by
plant or unit are only safe after this step.

Nearly every key is unique, so grouping by day buffers and shuffles the whole table row by row. When
only one or two measures are needed, each key and month is shuffled as one packed row instead: a
31-element array per measure and a bitmask of the ``reported`` days, where bit 0 is the first day.
Packing more measures at once would make the generated code too large to pay off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    dayofmonth,
    explode,
    expr,
    unix_date,
    when,
    zeroifnull,
)

from idlewatt.functions.dates import month_start
from idlewatt.functions.readings import all_not_null, is_offline

MONTH_SLOTS = range(31)


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``period`` or any key column."""
    return df.filter(all_not_null([*key, "period"]))


def deduplicate_daily(df: DataFrame, key: Sequence[str], *measures: str) -> DataFrame:
    """Deduplicate to one row per key and day, keeping the maximum of each measure."""
    return (
        drop_null_keys(df, key)
        .groupBy(*key, "period")
        .agg(*(F.max(m).alias(m) for m in measures))
    )


def get_offline_days(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply :func:`deduplicate_daily` to rows with outage above 0, filtering before the shuffle."""
    return deduplicate_daily(df.filter(is_offline()), key, "outage")


def get_non_null_days(df: DataFrame, key: Sequence[str], measure: str) -> DataFrame:
    """Deduplicate non-null values like :func:`deduplicate_daily`, but shuffle packed months."""
    packed_df = pack_months(df.filter(col(measure).isNotNull()), key, measure)
    return unpack_months(packed_df, key, measure)


def build_daily_series(df: DataFrame, key: Sequence[str], measure: str) -> DataFrame:
    """Deduplicate like :func:`deduplicate_daily`, partitioning packed months by key for windows."""
    packed_df = pack_months(df, key, measure).repartition(*key)
    return unpack_months(packed_df.sortWithinPartitions(*key, "month"), key, measure)


def pack_months(
    df: DataFrame, key: Sequence[str], *measures: str, **conditions: Column
) -> DataFrame:
    """Pack daily rows into one row per key and ``month``, adding a mask per named condition."""
    bit = expr("shiftleft(1L, slot)")
    masks = {
        "reported": bit,
        **{name: when(cond, bit) for name, cond in conditions.items()},
    }
    aggregates = [zeroifnull(bit_or(bits)).alias(name) for name, bits in masks.items()]
    for measure in measures:
        aggregates.append(
            build_slot_array(f"max(if(slot = {{slot}}, {measure}, NULL))").alias(
                measure
            )
        )
    slots_df = drop_null_keys(df, key).withColumn("slot", dayofmonth("period") - 1)
    return slots_df.groupBy(*key, month_start("period").alias("month")).agg(*aggregates)


def aggregate_plant_months(unit_months_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up packed unit months by plant, with daily ``units`` counts and ``outage`` totals."""
    return unit_months_df.groupBy("facility", "month").agg(
        bit_or("reported").alias("reported"),
        build_slot_array("sum(getbit(reported, {slot}))").alias("units"),
        build_slot_array("sum(outage[{slot}])").alias("outage"),
        *aggregates,
    )


def unpack_months(
    packed_df: DataFrame, keep_cols: Sequence[str], *array_cols: str
) -> DataFrame:
    """Explode to one row per ``reported`` day with ``keep_cols``, ``period`` and array values."""
    daily_df = packed_df.withColumn(
        "slot", explode(expr(f"sequence(0, {MONTH_SLOTS[-1]})"))
    )
    value_exprs = (f"{name}[slot] AS {name}" for name in array_cols)
    reported_df = daily_df.filter("getbit(reported, slot) = 1")
    return reported_df.selectExpr(
        *map("`{}`".format, keep_cols), "month + slot AS period", *value_exprs
    )


def build_slot_array(template: str) -> Column:
    """Build an array from a SQL template, replacing ``{slot}`` with each 0-based day of month."""
    return expr(
        f"array({', '.join(template.format(slot=slot) for slot in MONTH_SLOTS)})"
    )


def daily_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and ordered by day. Range frames count calendar days."""
    return Window.partitionBy(*key).orderBy(unix_date("period"))


def with_run_id(daily_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``run``, an id shared by a key's consecutive calendar days (gaps and islands)."""
    row_number = F.row_number().over(daily_window(key))
    return daily_df.withColumn("run", unix_date("period") - row_number)


def aggregate_consecutive_days(
    daily_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``start_day``, ``end_day``, ``days`` and aggregates per run of consecutive days."""
    runs = with_run_id(daily_df, key).groupBy(*key, "run")
    return runs.agg(
        F.min("period").alias("start_day"),
        F.max("period").alias("end_day"),
        count("*").alias("days"),
        *aggregates,
    ).drop("run")
