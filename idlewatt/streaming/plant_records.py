"""Streaming jobs that consume raw plant records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    pmod,
    size,
    struct,
    unix_date,
    when,
)

from idlewatt.feeds import PLANT_KEY, PLANTS, UNITS
from idlewatt.functions.numeric import share_pct
from idlewatt.functions.readings import BAND_LOWER_BOUNDS, is_offline
from idlewatt.operators.daily import daily_window
from idlewatt.operators.joins import narrow
from idlewatt.operators.merge import append_new, replace_keys, read_matching_rows
from idlewatt.operators.records import union_feeds, parse_keyed_readings, filter_by_feed
from idlewatt.operators.shares import PLANT_DAY
from idlewatt.session import cached
from idlewatt.sources.table import Table
from idlewatt.sources.warehouse import Warehouse
from idlewatt.streaming.ledger import Changelog
from idlewatt.streaming.runner import read_table_stream, run_stream

OUTAGE_ALERTS = "outage_alerts"
UNIT_CONTRIBUTIONS = "unit_contributions"

ALERT_PERCENT = BAND_LOWER_BOUNDS["hi"]
MATCH_WINDOW_DAYS = 2
# Number of salt buckets used to distribute a plant's units across tasks.
UNIT_GROUPS = 4096
PLANT_MONTH_KEY = ["facility", "month"]


def stream_outage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``outage_alerts``: the days on which a plant entered the high severity band.

    A record can create, move or retract an alert in its own month and in the plant's next month
    with a non-null outage percentage. Only those months' alerts are replaced. They are derived
    from a few boundary days per plant and month, located through an index of each plant's months.
    """
    store = Warehouse.for_job(spark, data_dir, out_dir)
    changelog = Changelog(store, f"{OUTAGE_ALERTS}_ledger", PLANTS)
    boundaries = store.output(f"{OUTAGE_ALERTS}_edges", day="month", order=PLANT_KEY)
    month_index = store.output(f"{OUTAGE_ALERTS}_months", order=PLANT_KEY)
    table = store.output(OUTAGE_ALERTS, day="month", order=PLANTS.key)

    def process_batch(batch: DataFrame) -> None:
        with changelog.posting(batch) as applied_batch:
            with cached(
                find_band_boundaries(applied_batch.current_in_same_months())
            ) as updates_df:
                plant_months = _get_known_months(
                    updates_df, month_index, applied_batch.footprint.rows
                )
                boundaries.correct(updates_df)
                month_index.correct(plant_months)
                with cached(
                    _get_affected_months(updates_df, plant_months)
                ) as affected_months:
                    _refresh_alerts(table, boundaries, affected_months)

    run_stream(
        parse_keyed_readings(read_table_stream(store, PLANTS.raw_table), PLANTS),
        process_batch,
        store,
        OUTAGE_ALERTS,
        every,
    )
    return table.read().select(
        *PLANTS.key, "percentOutage", "outage", "previous_day", "previous_pct"
    )


def find_band_boundaries(readings: DataFrame) -> DataFrame:
    """Collect the boundary ``days`` of each run in or out of the high band, per plant and month."""
    is_high = col("percentOutage") >= ALERT_PERCENT
    month_window = daily_window(PLANT_MONTH_KEY).orderBy(is_high.isNull(), "period")
    is_interior = is_high.eqNullSafe(
        lag(is_high).over(month_window)
    ) & is_high.eqNullSafe(lead(is_high).over(month_window))
    boundary = when(
        is_high.isNotNull() & ~is_interior, struct("period", "percentOutage", "outage")
    )
    days = readings.select(*PLANT_MONTH_KEY, boundary.alias("edge"))
    return days.groupBy(*PLANT_MONTH_KEY).agg(collect_list("edge").alias("days"))


def _get_known_months(
    updates_df: DataFrame, month_index: Table, count: int
) -> DataFrame:
    """Return all ``months`` that now have a non-null outage percentage, per plant in the batch."""
    plant_months = updates_df.groupBy("facility").agg(
        collect_list(when(size("days") > 0, col("month"))).alias("months"),
        collect_list("month").alias("touched"),
    )
    if month_index.exists:
        existing_df = narrow(month_index.read(), updates_df, PLANT_KEY, count).toDF(
            "facility", "stored"
        )
        unchanged_months = array_except(coalesce("stored", "touched"), "touched")
        plant_months = plant_months.join(existing_df, "facility", "left")
        plant_months = plant_months.withColumn(
            "months", concat("months", unchanged_months)
        )
    return plant_months.select("facility", "months")


def _get_affected_months(updates_df: DataFrame, plant_months: DataFrame) -> DataFrame:
    """Return updated months and adjacent indexed months, flagging those with ``stale`` alerts."""
    neighbors_expr = """stack(3,
        array_max(filter(months, other -> other < month)), false,
        month, true,
        array_min(filter(months, other -> other > month)), true) AS (month, stale)"""
    months = (
        updates_df.join(plant_months, "facility")
        .selectExpr("facility", neighbors_expr)
        .dropna()
    )
    return months.groupBy(*PLANT_MONTH_KEY).agg(bool_or("stale").alias("stale"))


def _refresh_alerts(
    alerts: Table, boundaries: Table, affected_months: DataFrame
) -> None:
    months = read_matching_rows(
        boundaries,
        affected_months,
        PLANT_MONTH_KEY,
        boundaries.footprint(affected_months),
    )
    days = months.join(affected_months, PLANT_MONTH_KEY).select(
        *PLANT_MONTH_KEY, "stale", inline("days")
    )
    updated_alerts = find_high_band_crossings(days).filter("stale").drop("stale")
    replace_keys(
        alerts, updated_alerts, PLANT_MONTH_KEY, keys=affected_months.filter("stale")
    )


def find_high_band_crossings(days: DataFrame) -> DataFrame:
    """Return the days in the high band whose previous non-null outage percentage was below it."""
    plant_window = daily_window(PLANT_KEY)
    lagged_df = days.select(
        "*",
        lag("period").over(plant_window).alias("previous_day"),
        lag("percentOutage").over(plant_window).alias("previous_pct"),
    )
    return lagged_df.filter(
        f"percentOutage >= {ALERT_PERCENT} AND previous_pct < {ALERT_PERCENT}"
    )


def stream_unit_contribution(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``unit_contributions``: each unit's share of its plant's outage.

    Unit and plant records match if they were fetched within 48 hours of each other, regardless of
    arrival time. A stream-stream join would have to keep both histories in its state, so the
    records are buffered in a table instead.
    """
    store = Warehouse.for_job(spark, data_dir, out_dir)
    buffer_table = store.output(
        f"{UNIT_CONTRIBUTIONS}_sightings", day="period", order=UNITS.key
    )
    table = store.output(UNIT_CONTRIBUTIONS, day="period", order=UNITS.key)

    def process_batch(batch: DataFrame) -> None:
        with cached(compact_observations(batch)) as observations:
            buffer_table.append(observations)
            batch_stats = buffer_table.footprint(observations)
            matches = match_unit_contributions(
                read_matching_rows(buffer_table, observations, PLANT_DAY, batch_stats)
            )
            if table.exists:
                append_new(table, matches)
            else:
                table.replace(matches)

    readings = union_feeds(
        lambda feed: parse_keyed_readings(
            read_table_stream(store, feed.raw_table), feed
        ),
        (UNITS, PLANTS),
    )
    run_stream(
        readings.filter(is_offline()), process_batch, store, UNIT_CONTRIBUTIONS, every
    )
    return table.read()


def compact_observations(readings: DataFrame) -> DataFrame:
    """Reduce repeated fetches of a value to the first and last per ``MATCH_WINDOW_DAYS`` bucket.

    Any record that matches an intermediate fetch also matches the first or last, so no matches
    are lost and duplicates do not cause join fan-out.
    """
    time_bucket = floor(
        unix_date(col("fetched_at").cast("date")) / MATCH_WINDOW_DAYS
    ).alias("span")
    grouped = readings.groupBy("feed", *UNITS.key, "outage", time_bucket)
    return grouped.agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )


def match_unit_contributions(observations: DataFrame) -> DataFrame:
    """Return each distinct pair of unit and plant outages observed within the match window.

    Only observations in the same or adjacent time buckets are joined. To avoid skew from plants
    with many units, each plant observation is replicated to the salt buckets of the units
    observed in that range.
    """
    tolerance = f"INTERVAL {MATCH_WINDOW_DAYS} DAYS"
    join_keys = [*PLANT_DAY, "span", "unit_group"]
    salt = pmod(F.hash("generator", "outage"), lit(UNIT_GROUPS))
    units = filter_by_feed(observations, UNITS).withColumn("unit_group", salt)
    plants = (
        filter_by_feed(observations, PLANTS)
        .withColumn("span", expr("explode(sequence(span - 1, span + 1))"))
        .join(units.select(*join_keys).distinct(), join_keys[:-1])
    )
    return (
        units.alias("unit")
        .join(plants.alias("plant").repartition(*join_keys), join_keys)
        .filter(
            f"unit.first <= plant.last + {tolerance} AND plant.first <= unit.last + {tolerance}"
        )
        .select(
            "facility",
            "unit.generator",
            "period",
            col("unit.outage").alias("unit_outage_mw"),
            col("plant.outage").alias("plant_outage_mw"),
        )
        .distinct()
        .withColumn("contribution_pct", share_pct("unit_outage_mw", "plant_outage_mw"))
    )
