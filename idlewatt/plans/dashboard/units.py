"""Dashboard reports on generating units.

Plant names are read from the full plant table, regardless of the date range, and are joined
after the unit rows have been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from idlewatt.feeds import UNIT
from idlewatt.functions.numeric import round_scaled
from idlewatt.functions.readings import all_not_null, is_offline
from idlewatt.operators.names import get_earliest_plant_names, with_plant_names
from idlewatt.operators.paging import descending_order, get_top_k
from idlewatt.operators.shares import mean_share, mean_share_of_units, unit_share_sums
from idlewatt.operators.streaks import find_longest_offline_streaks
from idlewatt.parameters import DEFAULT_LIMIT, MAX_LIMIT, Day
from idlewatt.sources.warehouse import Warehouse

UNIT_NAME_COLUMNS = ("facilityName", "generator")
DOMINANT_SHARE = 0.9


def generator_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the units with the most offline days."""
    store = Warehouse(spark, data_dir)
    return rank_units_by_offline_count(
        store.units(start, end), get_earliest_plant_names(store.plants()), limit
    )


def rank_units_by_offline_count(
    units: DataFrame, names: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank units by offline row count, excluding units that were never offline."""
    return rank_by_failures(
        compute_unit_totals(units.filter(is_offline())), names, limit
    )


def rank_by_failures(
    totals: DataFrame, names: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank units by offline row count, given the output of :func:`compute_unit_totals`."""
    counts_df = totals.filter("offline > 0").withColumnRenamed(
        "offline", "failure_days"
    )
    return _get_top_units(counts_df, "failure_days", names, limit)


def longest_streak(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the units with the longest offline streaks."""
    store = Warehouse(spark, data_dir)
    return longest_unit_streaks(
        store.units(start, end), get_earliest_plant_names(store.plants()), limit
    )


def longest_unit_streaks(
    units: DataFrame, names: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank units by :func:`~idlewatt.operators.streaks.find_longest_offline_streaks`."""
    return _get_top_units(
        find_longest_offline_streaks(units, UNIT), "streak_days", names, limit
    )


def generator_contribution(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = MAX_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the units with the largest mean share of their plant's reported outage."""
    store = Warehouse(spark, data_dir)
    units = store.units(start, end)
    plants = store.plants(start, end)
    return unit_contributions(
        units, plants, get_earliest_plant_names(store.plants()), limit
    )


def unit_contributions(
    units: DataFrame, plants: DataFrame, names: DataFrame, limit: int = MAX_LIMIT
) -> DataFrame:
    """Average the daily shares, each rounded to two decimals, by plant name and unit number.

    The denominator comes from the independent plant feed, so a share can exceed 100 percent.
    """
    contributions_df = (
        with_plant_names(unit_share_sums(units, plants), names, "inner")
        .groupBy(*UNIT_NAME_COLUMNS)
        .agg(F.sum("points").alias("points"), F.sum("shares").alias("shares"))
        .select(*UNIT_NAME_COLUMNS, mean_share(2).alias("contribution_pct"))
    )
    return get_top_k(
        contributions_df,
        limit,
        descending_order("contribution_pct", *UNIT_NAME_COLUMNS),
    )


def single_generator_outage(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = MAX_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the units that on average account for more than 90 percent of their plant's outage."""
    store = Warehouse(spark, data_dir)
    return dominant_units(
        store.units(start, end), get_earliest_plant_names(store.plants()), limit
    )


def dominant_units(
    units: DataFrame, names: DataFrame, limit: int = MAX_LIMIT
) -> DataFrame:
    """Rank units whose mean share of their plant's summed unit outage exceeds ``DOMINANT_SHARE``.

    A plant's only unit always qualifies if it has an outage. Means are rounded to 12 decimals so
    that floating-point error does not affect the threshold check or tie-breaking.
    """
    means_df = mean_share_of_units(units).withColumn("share", F.round("share", 12))
    dominant_df = means_df.filter(col("share") > DOMINANT_SHARE)
    share_pct = round_scaled(col("share") * 100, 2).alias("share_pct")
    return _get_top_units(dominant_df, "share", names, limit).select(
        *UNIT_NAME_COLUMNS, share_pct
    )


def generator_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the largest units by capacity, with their offline day counts."""
    store = Warehouse(spark, data_dir)
    return rank_units_by_capacity(
        store.units(start, end), get_earliest_plant_names(store.plants()), limit
    )


def rank_units_by_capacity(
    units: DataFrame, names: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank by maximum capacity per plant name and unit number, excluding plants not in ``names``."""
    return rank_by_capacity(compute_unit_totals(units), names, limit)


def rank_by_capacity(
    totals: DataFrame, names: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank units by maximum capacity, given the output of :func:`compute_unit_totals`."""
    capacity_df = (
        with_plant_names(totals, names, "inner")
        .groupBy(*UNIT_NAME_COLUMNS)
        .agg(
            zeroifnull(F.max("capacity")).alias("max_capacity_mw"),
            F.sum("offline").alias("offline_days"),
        )
    )
    return get_top_k(
        capacity_df, limit, descending_order("max_capacity_mw", *UNIT_NAME_COLUMNS)
    )


def unit_scorecard(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return each unit's name, capacity, offline days, longest streak and share of plant outage."""
    store = Warehouse(spark, data_dir)
    return score_units(
        store.units(start, end), get_earliest_plant_names(store.plants())
    )


def score_units(units: DataFrame, names: DataFrame) -> DataFrame:
    """Combine the metrics of the top-k unit reports for all units, without rounding."""
    metrics_df = (
        compute_unit_totals(units)
        .join(mean_share_of_units(units), list(UNIT), "left")
        .join(find_longest_offline_streaks(units, UNIT), list(UNIT), "left")
    )
    return with_plant_names(metrics_df, names).select(
        *UNIT,
        "facilityName",
        col("capacity").alias("max_capacity_mw"),
        col("offline").alias("offline_days"),
        zeroifnull("streak_days").alias("streak_days"),
        (col("share") * 100).alias("share_pct"),
    )


def compute_unit_totals(units: DataFrame) -> DataFrame:
    """Compute each unit's maximum ``capacity`` and ``offline`` row count."""
    grouped_units = units.filter(all_not_null(UNIT)).groupBy(*UNIT)
    return grouped_units.agg(
        F.max("capacity").alias("capacity"), count_if(is_offline()).alias("offline")
    )


def _get_top_units(
    df: DataFrame, metric: str, names: DataFrame, limit: int
) -> DataFrame:
    top_units_df = get_top_k(
        with_plant_names(df, names), limit, descending_order(metric, *UNIT)
    )
    return top_units_df.select(*UNIT_NAME_COLUMNS, metric)
