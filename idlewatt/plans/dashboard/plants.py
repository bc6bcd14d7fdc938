"""Dashboard reports on plants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, struct, when

from idlewatt.feeds import PLANT_KEY, PLANTS, feed_of
from idlewatt.functions.dates import iso_day, month_label, month_start
from idlewatt.functions.numeric import exact_mean, exact_sum_or_zero, round_scaled
from idlewatt.functions.readings import is_offline, is_online
from idlewatt.operators.daily import drop_null_keys
from idlewatt.operators.names import get_earliest_plant_names
from idlewatt.operators.paging import descending_order, get_top_k
from idlewatt.operators.streaks import find_longest_offline_streaks
from idlewatt.parameters import DEFAULT_LIMIT, Day
from idlewatt.sources.warehouse import Warehouse


def plant_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Summarize top plants by outage: capacity range, mean percentage, day counts and worst day."""
    return summarize_plants(Warehouse(spark, data_dir).plants(start, end), limit)


def summarize_plants(plants: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rank plants by total outage and compute summary statistics for the top ``limit``.

    A renamed plant is ranked separately under each name, but its statistics cover all of its
    rows. Finding the worst day requires a sort, so it is computed only for the top plants.
    """
    sort_order = descending_order("total_outage", "facility", "facilityName")
    totals_df = plants.groupBy("facility", "facilityName").agg(
        exact_sum_or_zero("outage").alias("total_outage")
    )
    top_plants_df = broadcast(get_top_k(totals_df, limit, sort_order))

    outage = col("outage")
    period = col("period")
    percent = col("percentOutage")
    worst_day_key = struct(
        -outage, period.isNull(), period, percent.isNull(), percent, outage
    )
    stats_df = (
        plants.join(top_plants_df, "facility", "left_semi")
        .groupBy("facility")
        .agg(
            F.min("capacity").alias("min_capacity_mw"),
            F.max("capacity").alias("max_capacity_mw"),
            exact_mean(percent).alias("avg_pct_outage"),
            count_if(is_offline()).alias("offline_days"),
            count_if(is_online()).alias("online_days"),
            F.min(when(outage.isNotNull(), worst_day_key)).alias("worst"),
        )
    )
    return get_top_k(
        stats_df.join(top_plants_df, "facility"), limit, sort_order
    ).select(
        "facility",
        "facilityName",
        "min_capacity_mw",
        "max_capacity_mw",
        "avg_pct_outage",
        "offline_days",
        "online_days",
        iso_day("worst.period").alias("worst_day"),
        col("worst.outage").alias("worst_day_mw"),
        round_scaled("worst.percentOutage", 1).alias("worst_day_pct"),
    )


def monthly_avg(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return the mean outage in MW per plant name and calendar month."""
    return monthly_means(Warehouse(spark, data_dir).plants(start, end))


def monthly_means(plants: DataFrame) -> DataFrame:
    """Average outage by name and month, which merges same-named plants and splits renamed ones."""
    return (
        drop_null_keys(plants, ["facilityName"])
        .groupBy("facilityName", month_start("period").alias("month"))
        .agg(exact_mean("outage").alias("avg_outage_mw"))
        .orderBy("facilityName", "month")
        .withColumn("month", month_label("month"))
    )


def plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from plant ID to earliest name, used to label the unit reports."""
    return get_earliest_plant_names(Warehouse(spark, data_dir).plants())


def compute_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = PLANTS.table,
    group_by: Sequence[str] = PLANT_KEY,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the longest offline streak for each group in a table, by default per plant."""
    df = Warehouse(spark, data_dir).read(feed_of(table).table, start, end)
    return find_longest_offline_streaks(df, group_by)
