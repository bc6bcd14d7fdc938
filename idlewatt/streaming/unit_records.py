"""Streaming jobs over raw unit records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    length,
    size,
    sort_array,
    split,
    struct,
    when,
)

from idlewatt.feeds import MEASURES, UNIT, UNITS
from idlewatt.functions.dates import month_start
from idlewatt.functions.numeric import is_outside_decimal_range, exact_sum_or_zero
from idlewatt.functions.readings import is_offline, is_online
from idlewatt.operators.joins import narrow
from idlewatt.operators.merge import REVISION_ORDER, get_latest_records
from idlewatt.operators.records import parse_keyed_readings
from idlewatt.session import cached
from idlewatt.sources.table import Table
from idlewatt.sources.warehouse import Warehouse
from idlewatt.streaming.ledger import Changelog
from idlewatt.streaming.runner import read_table_stream, run_stream

UNIT_STATUS = "unit_status"
DAILY_TOTALS = "daily_totals"
UNIT_STREAKS = "unit_streaks"

# Characters that encode each reported day's status in a unit's trace string.
OFFLINE_MARK = "x"
OTHER_MARK = "-"


def stream_unit_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``unit_status`` table with the latest reading for each unit."""
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    status_table = warehouse.output(UNIT_STATUS, order=UNIT)
    status_df = get_latest_readings(_stream_unit_readings(warehouse))
    run_stream(status_df, status_table.correct, warehouse, UNIT_STATUS, every)
    return status_table.read()


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return each unit's latest reading by date, then fetch time. State holds one row per unit."""
    unit_state = (
        when(is_offline(), "offline").when(is_online(), "online").otherwise("unknown")
    )
    latest_df = get_latest_records(readings_df, UNIT, ("period", *REVISION_ORDER))
    return latest_df.select(
        *UNITS.key, *MEASURES, "fetched_at", unit_state.alias("unit_state")
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``daily_totals`` table of fleet sums, using each reading's latest revision."""
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    changelog = Changelog(warehouse, f"{DAILY_TOTALS}_ledger", UNITS)
    totals_table = warehouse.output(DAILY_TOTALS, order=("period",))

    def process_batch(batch_df: DataFrame) -> None:
        with changelog.posting(batch_df) as changes:
            totals_table.correct(
                compute_weighted_totals(changes.entries_on_same_days())
            )

    run_stream(
        _stream_unit_readings(warehouse), process_batch, warehouse, DAILY_TOTALS, every
    )
    return totals_table.read()


def compute_weighted_totals(changelog_df: DataFrame) -> DataFrame:
    """Sum weighted changelog entries per day so that superseded readings cancel exactly.

    Retractions cancel exactly in decimal sums. Values outside the decimal range are netted first.
    """
    weight = col("weight")
    measures = ("capacity", "outage")

    def sum_in_range(measure: str) -> Column:
        return exact_sum_or_zero(
            when(is_outside_decimal_range(measure).isNull(), col(measure) * weight)
        ).alias(measure)

    def sum_all(measure: str) -> Column:
        net_value = expr(f"{measure} + zeroifnull({measure}_beyond * units)")
        return exact_sum_or_zero(net_value).alias(f"{measure}_mw")

    out_of_range_cols = (
        is_outside_decimal_range(measure).alias(f"{measure}_beyond")
        for measure in measures
    )
    netted_df = changelog_df.groupBy("period", *out_of_range_cols).agg(
        F.sum(weight).alias("units"),
        F.sum(when(is_offline(), weight).otherwise(0)).alias("offline"),
        *map(sum_in_range, measures),
    )
    return netted_df.groupBy("period").agg(
        F.sum("units").alias("units"),
        F.sum("offline").alias("offline_units"),
        *map(sum_all, measures),
    )


def stream_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``unit_streaks`` table with each unit's current and longest offline streak.

    A late record can split or merge streaks anywhere in a unit's history, so each unit-month is
    stored as a short trace string and a batch rebuilds only the affected months. The streak
    table stores a summary of each unit's history, so old traces are read only for late records.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    changelog = Changelog(warehouse, f"{UNIT_STREAKS}_ledger", UNITS)
    traces_table = warehouse.output(f"{UNIT_STREAKS}_traces", day="month", order=UNIT)
    streaks_table = warehouse.output(UNIT_STREAKS, order=UNIT)

    def process_batch(batch_df: DataFrame) -> None:
        with changelog.posting(batch_df) as changes:
            with cached(
                build_monthly_traces(changes.current_in_same_months())
            ) as traces_df:
                traces_table.correct(traces_df)
                if streaks_table.exists:
                    history_df = _get_other_month_traces(
                        traces_df, streaks_table, traces_table, changes.footprint.rows
                    )
                    traces_df = traces_df.unionByName(history_df)
                streaks_table.correct(compute_streaks_from_traces(traces_df))

    run_stream(
        _stream_unit_readings(warehouse), process_batch, warehouse, UNIT_STREAKS, every
    )
    return streaks_table.read().drop("earlier", "recent")


def build_monthly_traces(readings_df: DataFrame) -> DataFrame:
    """Encode each unit-month as one character per reported day, in order, skipping missing dates."""
    status_char = when(is_offline(), OFFLINE_MARK).otherwise(OTHER_MARK)
    trace = array_join(_collect_ordered("period", status_char), "").alias("trace")
    return readings_df.groupBy(*UNIT, "month").agg(
        F.max("period").alias("last_day"), trace
    )


def compute_streaks_from_traces(traces_df: DataFrame) -> DataFrame:
    """Concatenate each unit's traces (at most one character per day) and compute streak lengths.

    ``recent`` is the latest month's trace. ``earlier`` summarizes all preceding months as their
    longest streak and their trailing streak.
    """

    def get_longest_and_last_streak(trace_array: Column) -> tuple[Column, Column]:
        streaks = split(array_join(trace_array, ""), OTHER_MARK)
        return array_max(streaks), element_at(streaks, -1)

    monthly_traces = col("pieces")
    longest_streak, current_streak = get_longest_and_last_streak(monthly_traces)
    earlier_streaks = get_longest_and_last_streak(
        F.slice(monthly_traces, 1, size(monthly_traces) - 1)
    )
    units_df = traces_df.groupBy(*UNIT).agg(
        F.max("last_day").alias("last_day"),
        _collect_ordered("month", col("trace")).alias("pieces"),
    )
    return units_df.select(
        *UNIT,
        "last_day",
        length(current_streak).cast("long").alias("current_streak_days"),
        length(longest_streak).cast("long").alias("longest_streak_days"),
        concat_ws(OTHER_MARK, *earlier_streaks).alias("earlier"),
        element_at(monthly_traces, -1).alias("recent"),
    )


def _get_other_month_traces(
    updated_df: DataFrame, streaks_table: Table, traces_table: Table, count: int
) -> DataFrame:
    """Return traces for the updated units' other months, using stored summaries where possible."""
    affected_df = updated_df.groupBy(*UNIT).agg(F.min("month").alias("since"))
    existing_df = narrow(streaks_table.read(), updated_df, UNIT, count).join(
        affected_df, list(UNIT)
    )
    existing_df = existing_df.withColumn("last_month", month_start("last_day"))
    history_df = existing_df.filter("since >= last_month").selectExpr(
        *UNIT,
        "last_day",
        "stack(2, NULL, earlier, last_month, recent) AS (month, trace)",
    )
    if not (late_df := existing_df.filter("since < last_month")).isEmpty():
        stored_traces_df = narrow(traces_table.read(), late_df, UNIT, count).join(
            late_df, list(UNIT), "left_semi"
        )
        history_df = history_df.unionByName(stored_traces_df)
    return history_df.join(updated_df, [*UNIT, "month"], "left_anti")


def _collect_ordered(order_by: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_by, value.alias("text"))))["text"]


def _stream_unit_readings(warehouse: Warehouse) -> DataFrame:
    return parse_keyed_readings(read_table_stream(warehouse, UNITS.raw_table), UNITS)
