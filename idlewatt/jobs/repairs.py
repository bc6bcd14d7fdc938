"""Build a cleaned copy of the unit history, imputing untrusted outages from plant totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from idlewatt.feeds import MEASURES, UNITS
from idlewatt.functions.numeric import exact_sum_or_zero, is_finite
from idlewatt.functions.readings import all_not_null
from idlewatt.operators.joins import join_aggregate
from idlewatt.operators.shares import PLANT_DAY
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

REPAIRED_TABLE = "unit_days_repaired"
REPAIR_QUARANTINE = "repair_quarantine"
# A plant total covers the same units as the unit table if capacities match within this tolerance.
CAPACITY_TOLERANCE_MW = 0.05


def repair_unit_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write ``unit_days_repaired``, with one row per unit and day, and return the saved rows.

    Rows without a unit number or a day go to ``repair_quarantine``. The source tables are not
    modified.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    units = warehouse.units()
    warehouse.save(REPAIR_QUARANTINE, units.filter(~all_not_null(UNITS.key)))
    return warehouse.save(
        REPAIRED_TABLE, repair_units(units, warehouse.plants()), "period", UNITS.key
    )


def repair_units(units: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each unit-day's ``capacity`` and ``outage``, and the ``source`` of that outage.

    A trusted outage is ``reported``. If exactly one unit in a plant-day lacks one, it is ``derived``
    as the plant's trusted outage minus that of the other units, rounded to three decimals, provided
    the capacities reconcile and the result is between zero and the unit's capacity. Otherwise the
    outage is null and ``unknown``. Only the few plant-days with an untrusted unit are aggregated
    and joined to the plant table.
    """
    unit_days = materialize(get_trusted_readings(units, UNITS.key))
    untrusted_df = unit_days.filter("outage IS NULL").drop("outage")
    affected_keys = materialize(untrusted_df.select(*PLANT_DAY).distinct())
    unit_totals = (
        unit_days.join(affected_keys, PLANT_DAY, "left_semi")
        .groupBy(*PLANT_DAY)
        .agg(
            count_if(col("outage").isNull()).alias("untrusted"),
            exact_sum_or_zero("capacity").alias("unit_capacity"),
            exact_sum_or_zero("outage").alias("unit_outage"),
        )
    )
    # Round to nine decimals first to remove floating-point error from the subtraction.
    remainders = (
        get_trusted_readings(
            plants.join(affected_keys, PLANT_DAY, "left_semi"), PLANT_DAY
        )
        .join(unit_totals.filter("untrusted = 1"), PLANT_DAY)
        .filter(
            expr("round(abs(capacity - unit_capacity), 9)") <= CAPACITY_TOLERANCE_MW
        )
        .selectExpr(*PLANT_DAY, "round(round(outage - unit_outage, 9), 3) AS remainder")
    )
    is_valid_remainder = col("remainder").between(0, col("capacity"))
    repaired_df = join_aggregate(untrusted_df, remainders, PLANT_DAY, "left").select(
        *UNITS.key,
        "capacity",
        when(is_valid_remainder, col("remainder")).alias("outage"),
        when(is_valid_remainder, "derived").otherwise("unknown").alias("source"),
    )
    return (
        unit_days.dropna(subset="outage")
        .withColumn("source", lit("reported"))
        .union(repaired_df)
    )


def get_trusted_readings(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's maximum finite ``capacity`` and its trusted ``outage``.

    The outage is null unless exactly one distinct value lies between zero and that capacity.
    """
    finite_measures = {name: when(is_finite(name), col(name)) for name in MEASURES}
    df = df.filter(all_not_null(key_cols)).withColumns(finite_measures)
    non_negative_outage = when(col("outage") >= 0, col("outage"))
    daily_stats = df.groupBy(*key_cols).agg(
        F.max("capacity").alias("capacity"),
        F.min(non_negative_outage).alias("least"),
        F.max(non_negative_outage).alias("greatest"),
    )
    # When outages conflict, trust the minimum only if the second-lowest value exceeds the capacity.
    conflicts_df = join_aggregate(
        df.select(*key_cols, "outage"), daily_stats.filter("least < greatest"), key_cols
    )
    second_lowest_df = (
        conflicts_df.filter("outage > least")
        .groupBy(*key_cols, "capacity", "least")
        .agg(F.min("outage").alias("second"))
    )
    consistent_df = daily_stats.filter("least <=> greatest").drop("greatest")
    is_trusted = expr("least <= capacity AND (second IS NULL OR second > capacity)")
    return consistent_df.unionByName(second_lowest_df, allowMissingColumns=True).select(
        *key_cols, "capacity", when(is_trusted, col("least")).alias("outage")
    )
