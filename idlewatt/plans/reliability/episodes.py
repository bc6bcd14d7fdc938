"""Episodes of consecutive offline days: unit outages, plant blackouts and national spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    posexplode,
    product,
    quarter,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from idlewatt.feeds import PLANT_KEY, UNIT
from idlewatt.functions.dates import month_start
from idlewatt.functions.numeric import exact_sum_or_zero, megawatt_hours
from idlewatt.functions.readings import FULL_OUTAGE_PERCENT
from idlewatt.operators.daily import (
    aggregate_consecutive_days,
    get_offline_days,
    pack_months,
    aggregate_plant_months,
    deduplicate_daily,
    unpack_months,
)
from idlewatt.operators.day_masks import (
    lead_mask,
    mask_contains,
    last_day_in_mask,
    build_month_masks,
    subtract_mask,
)
from idlewatt.parameters import DEFAULT_SPIKE_PERCENT, Day, check_threshold
from idlewatt.sources.warehouse import Warehouse


def outage_episodes(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return unit outage episodes with their start, end, peak, lost energy and end status."""
    return find_outage_episodes(Warehouse(spark, data_dir).units(start, end))


def find_outage_episodes(units: DataFrame) -> DataFrame:
    """Group each unit's consecutive offline days into episodes. Only offline rows are shuffled."""
    episodes = aggregate_consecutive_days(
        get_offline_days(units, UNIT),
        UNIT,
        F.max("outage").alias("peak_mw"),
        megawatt_hours(exact_sum_or_zero("outage")).alias("lost_mwh"),
    )
    return with_end_status(episodes, units)


def with_end_status(episodes: DataFrame, units: DataFrame) -> DataFrame:
    """Add an ``ending`` status column to rows with a unit key and an ``end_day``.

    The status is ``recovered`` if the next day has a non-null outage, ``open`` if the unit has not
    reported since, and ``unknown`` otherwise.
    """
    masks = build_month_masks(units, UNIT, known=col("outage").isNotNull())
    coverage = masks.select(
        *UNIT,
        "month",
        lead_mask("known", UNIT).alias("known_next"),
        F.max(last_day_in_mask("reported"))
        .over(Window.partitionBy(*UNIT))
        .alias("last_report"),
    )
    end_status = (
        when(mask_contains("known_next", "end_day"), "recovered")
        .when(col("end_day") == col("last_report"), "open")
        .otherwise("unknown")
    )
    joined = episodes.withColumn("month", month_start("end_day")).join(
        coverage, [*UNIT, "month"]
    )
    return joined.select(*episodes.columns, end_status.alias("ending"))


def outage_survival(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Estimate the probability that an outage exceeds each duration, by start quarter (1-4)."""
    return estimate_survival_curves(
        find_outage_episodes(Warehouse(spark, data_dir).units(start, end))
    )


def estimate_survival_curves(episodes: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates, treating episodes with no observed recovery as censored.

    Episodes are pre-aggregated, so the windows run over one row per duration in days.
    """
    recovered = col("ending") == "recovered"
    duration_counts = episodes.groupBy(
        quarter("start_day").alias("start_quarter"), "days"
    ).agg(count_if(recovered).alias("ended"), count_if(~recovered).alias("censored"))
    by_quarter = Window.partitionBy("start_quarter")
    at_risk = F.sum(col("ended") + col("censored")).over(
        by_quarter.orderBy(desc("days"))
    )
    survival = product(expr("(at_risk - ended) / at_risk")).over(
        by_quarter.orderBy("days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "start_quarter",
        "days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def plant_blackouts(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return episodes in which every unit of a multi-unit plant was fully offline."""
    return find_blackout_episodes(Warehouse(spark, data_dir).units(start, end))


def find_blackout_episodes(units: DataFrame) -> DataFrame:
    """Find consecutive days on which two or more of a plant's units report, all 100% offline.

    A unit with a null outage percentage does not count as fully offline.
    """
    is_fully_offline = col("percentOutage") >= FULL_OUTAGE_PERCENT
    months = aggregate_plant_months(
        pack_months(units, UNIT, "outage", stopped=is_fully_offline),
        bit_or(subtract_mask("reported", "stopped")).alias("running"),
    )
    blackouts = months.withColumn(
        "reported", subtract_mask("reported", "running")
    ).filter("reported <> 0")
    return aggregate_consecutive_days(
        unpack_months(blackouts, PLANT_KEY, "units", "outage").filter("units >= 2"),
        PLANT_KEY,
        F.max("units").alias("max_units"),
        megawatt_hours(exact_sum_or_zero("outage")).alias("lost_mwh"),
    )


def spike_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_SPIKE_PERCENT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return national outage spikes above ``threshold`` percent, with each top plant by loss."""
    warehouse = Warehouse(spark, data_dir)
    return find_national_spikes(
        warehouse.plants(start, end), warehouse.national(start, end), threshold
    )


def find_national_spikes(
    plants: DataFrame, national: DataFrame, threshold: float = DEFAULT_SPIKE_PERCENT
) -> DataFrame:
    """Group consecutive days above ``threshold`` into episodes and join their plant losses.

    The national side has one row per calendar day, so it is small enough to collect into an array
    and to broadcast.
    """
    above_threshold = national.filter(col("percentOutage") > check_threshold(threshold))
    sorted_days = sort_array(collect_list(struct("period", "percentOutage")))
    spike_days = (
        deduplicate_daily(above_threshold, [], "percentOutage")
        .select(posexplode(sorted_days).alias("position", "day"))
        .select("day.*", (unix_date("day.period") - col("position")).alias("run"))
    )
    episodes = spike_days.groupBy("run").agg(
        F.min("period").alias("start_day"),
        F.max("period").alias("end_day"),
        F.max("percentOutage").alias("peak_pct"),
    )
    losses = (
        get_offline_days(
            plants.join(broadcast(spike_days), "period"), ["run", "facility"]
        )
        .groupBy("run", "facility")
        .agg(exact_sum_or_zero("outage").alias("lost"))
        .groupBy("run")
        .agg(
            count("*").alias("offline_plants"),
            F.min(struct(-col("lost"), "facility", "lost")).alias("leader"),
        )
    )
    return episodes.join(losses, "run", "left").select(
        "start_day",
        "end_day",
        "peak_pct",
        zeroifnull("offline_plants").alias("offline_plants"),
        col("leader.facility").alias("top_facility"),
        megawatt_hours("leader.lost").alias("top_lost_mwh"),
    )
