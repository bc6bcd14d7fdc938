"""Dashboard reports on the national outage and each plant's contribution to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, month, monthname, rint, when, year

from idlewatt.feeds import MEASURES
from idlewatt.functions.dates import iso_day
from idlewatt.functions.numeric import exact_mean, share_pct
from idlewatt.functions.readings import is_offline
from idlewatt.operators.daily import drop_null_keys
from idlewatt.operators.filters import filter_by_date_range
from idlewatt.operators.paging import ascending, descending_order, sort_rows, get_top_k
from idlewatt.operators.shares import mean_share, share_sums
from idlewatt.parameters import (
    DEFAULT_LIMIT,
    DEFAULT_SPIKE_PERCENT,
    Day,
    check_threshold,
    parse_required_date,
)
from idlewatt.sources.warehouse import Warehouse


def national_by_month(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return the mean national outage percentage for each month (Jan to Dec) across all years."""
    return seasonal_means(Warehouse(spark, data_dir).national(start, end))


def seasonal_means(national: DataFrame) -> DataFrame:
    """Average the outage percentage by month of the year, omitting months without data."""
    return (
        drop_null_keys(national, [])
        .groupBy(month("period").alias("month_no"), monthname("period").alias("month"))
        .agg(exact_mean("percentOutage").alias("avg_pct_outage"))
        .orderBy("month_no")
        .drop("month_no")
    )


def national_by_year(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return the mean national outage per calendar year, in MW and as a percentage."""
    return yearly_means(Warehouse(spark, data_dir).national(start, end))


def yearly_means(national: DataFrame) -> DataFrame:
    """Average the outage for each year with data, including partial years."""
    return (
        drop_null_keys(national, [])
        .groupBy(year("period").alias("year"))
        .agg(
            exact_mean("outage").alias("avg_outage_mw"),
            exact_mean("percentOutage").alias("avg_pct_outage"),
        )
        .orderBy("year")
    )


def contribution_by_date(
    spark: SparkSession, data_dir: str, *, date: Day, start: Day = None, end: Day = None
) -> DataFrame:
    """Return each plant's share of the national outage on the given date."""
    day = parse_required_date(date, "date")
    store = Warehouse(spark, data_dir)
    national = filter_by_date_range(store.national(day, day), start, end)
    return shares_on_day(store.plants(day, day), national, day)


def shares_on_day(plants: DataFrame, national: DataFrame, date: Day) -> DataFrame:
    """Compute each plant row's outage share on ``date``; empty if either table lacks that date.

    If the date has multiple national rows, the one with the smallest measures is used. All
    shares are 0 unless its outage is positive.
    """
    day = parse_required_date(date, "date")
    total_df = get_top_k(
        filter_by_date_range(national, day, day), 1, ascending(*MEASURES)
    ).select("period", col("outage").alias("national_outage_mw"))
    share = when(
        col("national_outage_mw") > 0, share_pct("outage", "national_outage_mw")
    )
    df = filter_by_date_range(plants, day, day).join(broadcast(total_df), "period")
    sort_order = descending_order(
        "contribution_pct", "facility", "facilityName", "outage"
    )
    return sort_rows(
        df.withColumn("contribution_pct", share.otherwise(0.0)), sort_order
    ).select("facilityName", "outage", "contribution_pct", "national_outage_mw")


def avg_contribution(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the plants with the largest mean share of the national outage."""
    store = Warehouse(spark, data_dir)
    return mean_national_shares(
        store.plants(start, end), store.national(start, end), limit
    )


def mean_national_shares(
    plants: DataFrame, national: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank plant names by mean daily share, rounding shares to four decimals and means to two."""
    sums_df = share_sums(plants, national, ["period"], ["facilityName"], decimals=4)
    basis_points = rint(mean_share(2))
    means_df = sums_df.select(
        "facilityName", (basis_points / 100).alias("avg_contribution_pct")
    )
    return get_top_k(
        means_df, limit, descending_order("avg_contribution_pct", "facilityName")
    )


def spike_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_SPIKE_PERCENT,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Rank plants by mean share on days when the national outage exceeds ``threshold`` percent."""
    store = Warehouse(spark, data_dir)
    return spike_shares(
        store.plants(start, end), store.national(start, end), threshold, limit
    )


def spike_shares(
    plants: DataFrame,
    national: DataFrame,
    threshold: float = DEFAULT_SPIKE_PERCENT,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Average the shares on days strictly above the threshold. Online plants contribute 0."""
    spikes_df = national.filter(col("percentOutage") > check_threshold(threshold))
    sums_df = share_sums(plants, spikes_df, ["period"], ["facilityName"], decimals=2)
    means_df = sums_df.select("facilityName", mean_share(2).alias("contribution_pct"))
    return get_top_k(
        means_df, limit, descending_order("contribution_pct", "facilityName")
    )


def peak_national_days(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_LIMIT,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return the days with the highest national outage and the plants offline on each."""
    store = Warehouse(spark, data_dir)
    return plants_on_peak_days(
        store.plants(start, end), store.national(start, end), limit
    )


def plants_on_peak_days(
    plants: DataFrame, national: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Join the top ``limit`` national rows to offline plants, with nulls where no plant matches.

    The peak dates (at most 100) are collected first and pushed down to the plant scan. An outer
    join would shuffle all plants for a day into one task, so unmatched peaks are unioned instead.
    """
    valid_df = national.filter(col("outage").isNotNull())
    peaks_df = get_top_k(
        valid_df, limit, descending_order("outage", "period", "percentOutage")
    ).select("period", col("outage").alias("national_outage_mw"), "percentOutage")
    peak_dates = [
        row.period for row in peaks_df.select("period").collect() if row.period
    ]
    offline_df = plants.filter(col("period").isin(peak_dates) & is_offline()).select(
        "period", "facility", "facilityName", col("outage").alias("facility_outage_mw")
    )
    unmatched_df = peaks_df.join(
        broadcast(offline_df.select("period").distinct()), "period", "left_anti"
    )
    matched_df = offline_df.join(broadcast(peaks_df), "period")
    sort_order = descending_order(
        "national_outage_mw", "period", "facility", "facility_outage_mw"
    )
    return sort_rows(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True), sort_order
    ).select(
        iso_day("period").alias("period"),
        "national_outage_mw",
        "percentOutage",
        "facilityName",
        "facility_outage_mw",
    )
