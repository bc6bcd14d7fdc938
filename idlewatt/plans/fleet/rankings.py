"""Outage distribution across the fleet. No report sorts all of a day's plants in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    nanvl,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    unix_date,
    when,
    year,
    zeroifnull,
)

from idlewatt.feeds import PLANT_KEY, UNIT
from idlewatt.functions.dates import month_label, month_start, rollup_label
from idlewatt.functions.numeric import (
    as_decimal,
    is_outside_decimal_range,
    clamp,
    exact_sum_or_zero,
    megawatt_hours,
)
from idlewatt.functions.readings import is_offline
from idlewatt.operators.daily import drop_null_keys, get_offline_days
from idlewatt.operators.paging import descending_order
from idlewatt.parameters import DEFAULT_LIMIT, Day, check_count, check_limit
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

TOP_PLANT_COUNT = 10
SIZE_BUCKETS_PER_DOUBLING = 64
QUANTILES = {"p50_mw": 0.5, "p90_mw": 0.9, "p99_mw": 0.99}
QUANTILE_ACCURACY = 1000
TRAILING_DAYS = 30


def monthly_plant_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return each month's top plants by lost energy, with their rank in the previous month."""
    return rank_plants_by_month(Warehouse(spark, data_dir).plants(start, end), limit)


def rank_plants_by_month(plants: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rank the top ``limit`` plants per month without computing the full ranking.

    Spark applies the per-month limit before the shuffle. A top plant's previous rank is the number
    of plants ranked at or above it in the previous month, counted by joining against a broadcast
    of ``limit`` rows per month.
    """
    check_limit(limit)
    losses = materialize(
        get_offline_days(plants, PLANT_KEY)
        .groupBy("facility", month_start("period").alias("month"))
        .agg(exact_sum_or_zero("outage").alias("lost"))
    )
    month_window = Window.partitionBy("month").orderBy(
        *descending_order("lost", "facility")
    )
    ranked = losses.withColumn("place", row_number().over(month_window))
    top_plants = materialize(ranked.filter(col("place") <= limit))

    lookup_keys = top_plants.select(
        "facility", "place", add_months("month", -1).alias("month")
    )
    previous_losses = losses.join(broadcast(lookup_keys), ["facility", "month"]).select(
        "month",
        "place",
        col("facility").alias("leader"),
        col("lost").alias("leader_lost"),
    )
    previous_ranks = (
        losses.join(broadcast(previous_losses), "month")
        .filter("lost > leader_lost OR (lost = leader_lost AND facility <= leader)")
        .groupBy(add_months("month", 1).alias("month"), "place")
        .agg(count("*").alias("previous_place"))
    )
    return top_plants.join(
        broadcast(previous_ranks), ["month", "place"], "left"
    ).select(
        month_label("month").alias("month"),
        col("place").cast("long"),
        "facility",
        megawatt_hours("lost").alias("lost_mwh"),
        "previous_place",
    )


def outage_concentration(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Measure how concentrated each day's outage is across plants."""
    return compute_daily_concentration(Warehouse(spark, data_dir).plants(start, end))


def compute_daily_concentration(plants: DataFrame) -> DataFrame:
    """Compute the top-10 share, Herfindahl index and number of plants covering half the outage.

    The plant count needs cumulative sums in descending outage order. These run in two stages: over
    each day's size buckets, then over the distinct values within a bucket, but only for buckets
    that overlap the top 10 or the first half of the total. Each sum is split into a decimal
    ``amount`` and a ``rest`` for values outside the decimal range. Shares are null when the total
    is infinite.
    """
    outage, total = col("outage"), col("total")
    offline_days = get_offline_days(plants, PLANT_KEY).withColumn(
        "size_class", floor(log2(outage) * SIZE_BUCKETS_PER_DOUBLING)
    )
    sums = {
        "plants": count("*"),
        "amount": zeroifnull(F.sum(as_decimal(outage))),
        "rest": zeroifnull(F.sum(is_outside_decimal_range(outage))),
    }
    agg_exprs = [expr.alias(name) for name, expr in sums.items()]
    # Scale values by their bucket's magnitude before squaring to avoid overflow.
    scale = F.pow(2, F.expr(f"size_class div {SIZE_BUCKETS_PER_DOUBLING}"))

    by_day = Window.partitionBy("period")
    larger_buckets = by_day.orderBy(desc("size_class")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = (
        offline_days.groupBy("period", "size_class")
        .agg(*agg_exprs, F.sum(F.pow(outage / scale, 2)).alias("squares"))
        .withColumns(
            {
                f"{name}_before": zeroifnull(F.sum(name).over(larger_buckets))
                for name in sums
            }
        )
        .withColumns({f"all_{name}": F.sum(name).over(by_day) for name in sums})
        .withColumn("total", F.expr("double(all_amount) + all_rest"))
        .withColumn("hhi", F.sum(col("squares") * F.pow(scale / total, 2)).over(by_day))
        .filter(
            f"plants_before < {TOP_PLANT_COUNT} OR double(amount_before) + rest_before <= total / 2"
        )
        .drop(*sums)
    )

    by_bucket = Window.partitionBy("period", "size_class").orderBy(desc("outage"))
    larger_values = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_sums = (
        offline_days.groupBy("period", "size_class", "outage")
        .agg(*agg_exprs)
        .join(buckets, ["period", "size_class"])
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before")
                + zeroifnull(F.sum(name).over(larger_values))
                for name in sums
            }
        )
    )

    plants_in_top = clamp(TOP_PLANT_COUNT - col("plants_before"), 0, col("plants"))
    top_share = F.sum(plants_in_top * outage) / F.max(total)
    return cumulative_sums.groupBy("period").agg(
        F.max("all_plants").alias("offline_plants"),
        F.max(total).alias("outage_mw"),
        nanvl(top_share * 100, lit(None)).alias("top10_pct"),
        nanvl(F.max("hhi"), lit(None)).alias("hhi"),
        F.sum(least(_plants_to_reach_half(), col("plants"))).alias("plants_for_half"),
    )


def _plants_to_reach_half() -> Column:
    """Count the outages of this size needed to bring the cumulative sum to half the daily total."""
    shortfall = F.expr("all_amount - amount_before - amount_before")
    step = as_decimal("outage") * 2
    exact_count = call_function("div", shortfall, step) + (shortfall % step > 0).cast(
        "long"
    )
    approx_shortfall = F.expr("total / 2 - double(amount_before) - rest_before")
    approx_count = ceil(nanvl(approx_shortfall / col("outage"), lit(1.0)))
    return (
        when(col("all_rest") == 0, when(shortfall > 0, exact_count).otherwise(0))
        .when(nanvl(approx_shortfall, lit(0.0)) > 0, approx_count)
        .otherwise(0)
    )


def approx_outage_quantiles(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return the approximate p50, p90 and p99 unit outage per month, per year and overall."""
    return compute_outage_quantiles(Warehouse(spark, data_dir).units(start, end))


def compute_outage_quantiles(
    units: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate outage quantiles, shuffling only the sketches.

    Each quantile is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = percentile_approx("outage", list(QUANTILES.values()), accuracy)
    return (
        drop_null_keys(units, [])
        .filter(is_offline())
        .select(
            year("period").alias("year"), month_start("period").alias("month"), "outage"
        )
        .rollup("year", "month")
        .agg(count("*").alias("offline_rows"), quantiles.alias("quantiles"))
        .select(
            rollup_label("year", "month").alias("span"),
            "offline_rows",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_offline_units(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = TRAILING_DAYS,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Count distinct offline units and plants in each day's trailing window (default 30 days)."""
    return count_recently_offline_units(
        Warehouse(spark, data_dir).units(start, end), days
    )


def count_recently_offline_units(
    units: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute rolling distinct counts. They are exact because approximating would be no cheaper.

    Dates are split into blocks of the window length. A unit counts in a block from its first
    offline day onward, and in the next block until the offset of its last offline day. Two offsets
    per unit and block are therefore enough, and units with equal offsets are aggregated together.
    """
    check_count(days, "days")
    offset = pmod(unix_date("period"), lit(days))
    blocks = (
        drop_null_keys(units, UNIT)
        .filter(is_offline())
        .groupBy(*UNIT, date_sub("period", offset).alias("block"))
        .agg(F.min(offset).alias("first"), F.max(offset).alias("last"))
    )
    ranges = blocks.selectExpr(
        *UNIT,
        f"stack(2, block, first, 0, block + {days}, {days}, last) AS (block, since, until)",
    )
    merged = ranges.groupingSets(
        [[*UNIT, "block"], [*PLANT_KEY, "block"]], *UNIT, "block"
    ).agg(F.min("since").alias("since"), F.max("until").alias("until"))
    is_plant = col("generator").isNull()
    counts = (
        merged.groupBy("block", "since", "until")
        .agg(count_if(~is_plant).alias("units"), count_if(is_plant).alias("plants"))
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .filter("offset >= since OR offset < until")
        .groupBy(date_add("block", "offset").alias("period"))
        .agg(
            F.sum("units").alias("offline_units"),
            F.sum("plants").alias("offline_plants"),
        )
    )
    periods = drop_null_keys(units, []).select("period").distinct()
    return periods.join(broadcast(counts), "period", "left").fillna(0)
