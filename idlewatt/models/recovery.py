"""Predict the remaining duration of ongoing unit outages, in days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    log2,
    map_from_entries,
    month,
    percentile,
    struct,
    when,
)

from idlewatt.feeds import UNIT, UNITS
from idlewatt.functions.dates import day_literal
from idlewatt.functions.numeric import clamp
from idlewatt.functions.readings import FULL_OUTAGE_PERCENT, is_offline
from idlewatt.operators.daily import deduplicate_daily, with_run_id
from idlewatt.parameters import Day, parse_required_date
from idlewatt.plans.reliability.episodes import with_end_status
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

# Ordered from most to least predictive. Rare combinations back off to a shorter prefix.
FEATURES = ("phase", "stage", "start_month")
MIN_TRAINING_DAYS = 10


def return_to_service(
    spark: SparkSession, data_dir: str, *, cutoff: Day, include_pending: bool = False
) -> DataFrame:
    """Predict the remaining outage days for each offline unit-day from ``cutoff`` onwards.

    ``include_pending`` also returns outages with no observed end, with null ``actual_days``.
    """
    return predict_remaining_days(
        Warehouse(spark, data_dir).units(), cutoff, include_pending
    )


def predict_remaining_days(
    units: DataFrame, cutoff: Day, include_pending: bool = False
) -> DataFrame:
    """Predict the median remaining duration of similar past days, which minimises absolute error.

    Training uses only outages observed to end before the cutoff. Medians are computed exactly from
    counts per duration. There are only a few hundred feature combinations, so the model is a small
    lookup map embedded in the query plan as a scalar subquery.
    """
    cutoff_date = day_literal(parse_required_date(cutoff, "cutoff"))
    offline_days = materialize(build_recovery_features(units))
    has_ended = col("actual_days").isNotNull()
    lookup_keys = [
        concat_ws("/", *FEATURES[:prefix_len])
        for prefix_len in range(len(FEATURES), -1, -1)
    ]

    medians = (
        offline_days.filter(has_ended & (date_add("end_day", 1) < cutoff_date))
        .groupBy(*FEATURES, "actual_days")
        .count()
        .withColumn("cell", explode(array(*lookup_keys)))
        .groupBy("cell")
        .agg(
            percentile("actual_days", 0.5, col("count")).alias("median"),
            F.sum("count").alias("days"),
        )
        .filter((col("days") >= MIN_TRAINING_DAYS) | (col("cell") == ""))
    )
    lookup = medians.select(map_from_entries(collect_list(struct("cell", "median"))))

    scoring_df = offline_days.filter(
        (col("period") >= cutoff_date) & (has_ended | lit(include_pending))
    )
    prediction = coalesce(*(lookup.scalar()[key] for key in lookup_keys), lit(0.0))
    return scoring_df.select(
        *UNITS.key, "actual_days", prediction.alias("predicted_days")
    )


def build_recovery_features(units: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``actual_days`` label for each offline unit-day.

    ``phase`` distinguishes a full outage, the ramp-up after one, a worsening partial outage and a
    steady one. ``stage`` buckets the remaining percent offline during ramp-up, and the log of the
    elapsed days otherwise.
    """
    outage_window = Window.partitionBy(*UNIT, "run").orderBy("period")
    outage_pct = col("percentOutage")
    is_stopped = outage_pct >= FULL_OUTAGE_PERCENT
    running_max = F.max(outage_pct).over(outage_window)
    is_restarting = ~is_stopped & (running_max >= FULL_OUTAGE_PERCENT)
    is_deepening = (outage_pct == running_max) & (
        outage_pct > lag(outage_pct).over(outage_window)
    )
    elapsed_days = when(is_stopped, count_if(is_stopped).over(outage_window)).otherwise(
        count("*").over(outage_window)
    )

    phase = (
        when(is_stopped, "stopped")
        .when(is_restarting, "restarting")
        .when(is_deepening, "deepening")
    )
    stage = when(is_restarting, clamp(outage_pct, 0, 100) / 20).otherwise(
        log2(elapsed_days) * 2
    )
    unbounded_window = outage_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offline_days = with_run_id(
        deduplicate_daily(units.filter(is_offline()), UNIT, "percentOutage"), UNIT
    ).select(
        *UNITS.key,
        phase.otherwise("reduced").alias("phase"),
        stage.cast("int").alias("stage"),
        month(F.min("period").over(outage_window)).alias("start_month"),
        F.max("period").over(unbounded_window).alias("end_day"),
    )
    remaining_days = when(col("ending") == "recovered", datediff("end_day", "period"))
    return (
        with_end_status(offline_days, units)
        .withColumn("actual_days", remaining_days)
        .drop("ending")
    )
