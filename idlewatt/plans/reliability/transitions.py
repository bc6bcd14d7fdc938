"""Day-over-day state transitions: failures, severity band changes and Markov chain forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from idlewatt.feeds import PLANT_KEY, UNIT
from idlewatt.functions.readings import is_offline, is_online
from idlewatt.operators.day_masks import (
    build_band_masks,
    intersect_masks,
    lead_mask,
    lag_mask,
    last_day_in_mask,
    build_month_masks,
    subtract_mask,
)
from idlewatt.parameters import Day, check_count
from idlewatt.sources.warehouse import Warehouse

BANDS = ("lo", "mid", "hi")
TRANSITIONS = {
    f"{source}_to_{target}": (source, target)
    for source, target in product(BANDS, BANDS)
}
OUTLOOK_DAYS = 30


def unit_reliability(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return the failure count, mean days between failures and mean downtime per unit and year."""
    return compute_yearly_reliability(Warehouse(spark, data_dir).units(start, end))


def compute_yearly_reliability(units_df: DataFrame) -> DataFrame:
    """Compute reliability metrics per unit and year.

    A failure is an offline day directly after an online day, which may be in the previous year.
    """
    monthly_df = (
        build_month_masks(units_df, UNIT, offline=is_offline(), online=is_online())
        .withColumn("online", subtract_mask("online", "offline"))
        .withColumn("failed", intersect_masks("offline", lag_mask("online", UNIT)))
    )
    yearly_df = monthly_df.groupBy(*UNIT, year("month").alias("year")).agg(
        F.sum(bit_count("offline")).alias("offline_days"),
        F.sum(bit_count("online")).alias("online_days"),
        F.sum(bit_count("failed")).alias("failures"),
    )
    return yearly_df.withColumns(
        {
            "mean_days_between": try_divide("online_days", "failures"),
            "mean_days_down": try_divide("offline_days", "failures"),
        }
    )


def severity_transitions(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return the units' severity band transition counts and probabilities per month of the year."""
    return count_band_transitions(Warehouse(spark, data_dir).units(start, end))


def count_band_transitions(units_df: DataFrame) -> DataFrame:
    """Count transitions, including self-transitions, by the month of their first day."""
    transition_totals = (
        struct(
            lit(source).alias("from_band"),
            lit(target).alias("to_band"),
            F.sum(transition).alias("transitions"),
        )
        for transition, (source, target) in TRANSITIONS.items()
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("month_no", "from_band")
    )
    return (
        _count_monthly_transitions(units_df, UNIT)
        .groupBy(month("month").alias("month_no"))
        .agg(inline(array(*transition_totals)))
        .filter(col("transitions") > 0)
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def severity_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    days_ahead: int = OUTLOOK_DAYS,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Forecast each plant's band probabilities ``days_ahead`` days after its last report."""
    return forecast_band_probabilities(
        Warehouse(spark, data_dir).plants(start, end), days_ahead
    )


def forecast_band_probabilities(
    plants_df: DataFrame, days_ahead: int = OUTLOOK_DAYS
) -> DataFrame:
    """Advance each plant's Markov chain. A band with no observed outgoing transition is absorbing.

    The 3x3 transition matrix fits in the plant's row, so the steps run as a fold with no shuffle.
    """
    check_count(days_ahead, "days_ahead")
    counts_df = (
        _count_monthly_transitions(plants_df, PLANT_KEY)
        .groupBy("facility")
        .agg(
            *(F.sum(transition).alias(transition) for transition in TRANSITIONS),
            *(F.max(last_day_in_mask(band)).alias(f"last_{band}") for band in BANDS),
        )
        .withColumn("last_day", greatest(*(f"last_{band}" for band in BANDS)))
        .filter(col("last_day").isNotNull())
    )
    last_band = coalesce(
        *(when(expr(f"last_{band} = last_day"), band) for band in BANDS)
    )
    chains_df = counts_df.withColumns(
        {
            "band": last_band,
            **{
                transition: _transition_probability(transition)
                for transition in TRANSITIONS
            },
        }
    )

    def advance_distribution(distribution: Column, _: Column) -> Column:
        next_probabilities = (
            sum(
                distribution[source] * col(f"{source}_to_{target}") for source in BANDS
            ).alias(target)
            for target in BANDS
        )
        return struct(*next_probabilities)

    initial_distribution = struct(
        *((col("band") == band).cast("double").alias(band) for band in BANDS)
    )
    outlook = aggregate(
        sequence(lit(1), lit(days_ahead)), initial_distribution, advance_distribution
    )
    probability_cols = (col(f"outlook.{band}").alias(f"p_{band}") for band in BANDS)
    return chains_df.withColumn("outlook", outlook).select(
        "facility", "last_day", "band", *probability_cols
    )


def _count_monthly_transitions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the band bitmasks per key and month, with a count for each of the nine transitions."""
    masks_df = build_band_masks(df, key_cols).withColumns(
        {f"next_{band}": lead_mask(band, key_cols) for band in BANDS}
    )
    return masks_df.withColumns(
        {
            transition: bit_count(intersect_masks(source, f"next_{target}"))
            for transition, (source, target) in TRANSITIONS.items()
        }
    )


def _transition_probability(transition: str) -> Column:
    source, target = TRANSITIONS[transition]
    outgoing_total = sum(col(f"{source}_to_{band}") for band in BANDS)
    return coalesce(
        try_divide(transition, outgoing_total), lit(float(source == target))
    )
