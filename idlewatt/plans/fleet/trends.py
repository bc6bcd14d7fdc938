"""Plant outage time series. Each report starts from one row per plant and calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    lit,
    month,
    regr_sxx,
    regr_sxy,
    sequence,
    stddev_pop,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from idlewatt.feeds import PLANT_KEY
from idlewatt.functions.dates import (
    DAYS_PER_YEAR,
    month_index,
    month_label,
    month_start,
    rollup_label,
)
from idlewatt.functions.numeric import (
    clamp,
    exact_mean,
    exact_sum_or_zero,
    megawatt_hours,
    round_scaled,
)
from idlewatt.operators.daily import (
    build_daily_series,
    daily_window,
    get_non_null_days,
    pack_months,
    deduplicate_daily,
    unpack_months,
)
from idlewatt.parameters import Day
from idlewatt.sources.warehouse import Warehouse

MIN_TREND_DAYS = 730


def gap_filled_series(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return a complete daily series per plant, forward-filling gaps with the last known outage."""
    return forward_fill(Warehouse(spark, data_dir).plants(start, end))


def forward_fill(plants: DataFrame) -> DataFrame:
    """Repeat each non-null reading daily until the next one, avoiding a calendar table join."""
    days_to_next = datediff(lead("period").over(daily_window(PLANT_KEY)), "period")
    return (
        build_daily_series(
            plants.filter(col("outage").isNotNull()), PLANT_KEY, "outage"
        )
        .withColumn("holes", zeroifnull(days_to_next - 1))
        .withColumn("days_carried", explode(sequence(lit(0), "holes")))
        .withColumn("period", date_add("period", "days_carried"))
        .drop("holes")
    )


def rolling_outage(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return each plant's rolling outage metrics over the trailing 7 and 30 calendar days."""
    return compute_rolling_metrics(Warehouse(spark, data_dir).plants(start, end))


def compute_rolling_metrics(plants: DataFrame) -> DataFrame:
    """Compute rolling metrics. Missing days and nulls neither count as 0 nor extend the window."""
    window_7d = daily_window(PLANT_KEY).rangeBetween(-6, 0)
    window_30d = daily_window(PLANT_KEY).rangeBetween(-29, 0)
    return build_daily_series(plants, PLANT_KEY, "outage").select(
        "facility",
        "period",
        avg("outage").over(window_7d).alias("mean_7d"),
        avg("outage").over(window_30d).alias("mean_30d"),
        F.max("outage").over(window_30d).alias("max_30d"),
        count("outage").over(window_30d).alias("known_30d"),
    )


def year_over_year(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Compare each plant's mean monthly outage with the same month a year earlier."""
    return compute_year_over_year(Warehouse(spark, data_dir).plants(start, end))


def compute_year_over_year(plants: DataFrame) -> DataFrame:
    """Compute the change from exactly 12 calendar months earlier; null if that month is missing."""
    plant_window = Window.partitionBy("facility").orderBy(month_index("month"))
    prior_year_window = plant_window.rangeBetween(-12, -12)
    return (
        get_non_null_days(plants, PLANT_KEY, "outage")
        .groupBy("facility", month_start("period").alias("month"))
        .agg(exact_mean("outage").alias("avg_outage_mw"))
        .withColumn(
            "prior_avg_outage_mw", F.max("avg_outage_mw").over(prior_year_window)
        )
        .withColumn(
            "change_mw", round_scaled(expr("avg_outage_mw - prior_avg_outage_mw"), 2)
        )
        .withColumn("month", month_label("month"))
    )


def lost_energy_rollup(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Return plant and fleet lost energy and percent offline by month, by year and overall."""
    return roll_up_losses(Warehouse(spark, data_dir).plants(start, end))


def roll_up_losses(plants: DataFrame) -> DataFrame:
    """Roll up monthly plant totals into six grouping sets, weighting percentages by capacity.

    Days are deduplicated within packed months, so no task holds aggregation state for every day.
    """
    packed = pack_months(plants, PLANT_KEY, "capacity", "outage")
    monthly_totals = (
        unpack_months(packed, ["facility", "month"], "capacity", "outage")
        .filter("capacity > 0 AND outage IS NOT NULL")
        .groupBy("facility", "month")
        .agg(
            count("*").alias("days"),
            exact_sum_or_zero("outage").alias("outage"),
            F.sum("capacity").alias("capacity"),
        )
        .withColumn("year", year("month"))
    )
    levels = [
        [*scope, *grain]
        for scope in (PLANT_KEY, ())
        for grain in (["month"], ["year"], [])
    ]
    totals = monthly_totals.groupingSets(levels, "facility", "year", "month").agg(
        F.sum("days").alias("days"),
        megawatt_hours(exact_sum_or_zero("outage")).alias("lost_mwh"),
        (exact_sum_or_zero("outage") / F.sum("capacity") * 100).alias("lost_pct"),
    )
    return totals.select(
        when(col("facility").isNull(), "fleet").otherwise("plant").alias("scope"),
        coalesce("facility", lit("")).alias("facility"),
        rollup_label("year", "month").alias("span"),
        "days",
        "lost_mwh",
        "lost_pct",
    )


def plant_national_correlation(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Measure how strongly each plant's outages correlate with national outages."""
    warehouse = Warehouse(spark, data_dir)
    return correlate_with_national(
        warehouse.plants(start, end), warehouse.national(start, end)
    )


def correlate_with_national(plants: DataFrame, national: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily plant and national percent offline.

    The correlation is null if either series is constant. The national side has one row per
    calendar day, so it is broadcast.
    """
    plant_col = "percentOutage"
    national_col = "national_pct"
    national_days = (
        deduplicate_daily(national, [], plant_col)
        .dropna()
        .withColumnRenamed(plant_col, national_col)
    )
    has_variance = (F.min(plant_col) < F.max(plant_col)) & (
        F.min(national_col) < F.max(national_col)
    )
    pearson = try_divide(
        covar_pop(plant_col, national_col),
        stddev_pop(plant_col) * stddev_pop(national_col),
    )
    return (
        get_non_null_days(plants, PLANT_KEY, plant_col)
        .join(broadcast(national_days), "period")
        .groupBy("facility")
        .agg(
            count("*").alias("days"),
            when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )


def plant_outage_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = MIN_TREND_DAYS,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return each plant's seasonally adjusted trend in percent offline per year."""
    return fit_seasonal_trends(Warehouse(spark, data_dir).plants(start, end), min_days)


def fit_seasonal_trends(plants: DataFrame, min_days: int = MIN_TREND_DAYS) -> DataFrame:
    """Fit a least-squares trend with one intercept per month of the year and a shared slope.

    The slope is the pooled within-month covariance divided by the pooled variance of time, so two
    aggregations replace a per-plant regression.
    """
    years = unix_date("period") / DAYS_PER_YEAR
    seasonal_stats = (
        get_non_null_days(plants, PLANT_KEY, "percentOutage")
        .groupBy("facility", month("period"))
        .agg(
            count("*").alias("days"),
            regr_sxy("percentOutage", years).alias("covariation"),
            regr_sxx("percentOutage", years).alias("variation"),
        )
    )
    trends = seasonal_stats.groupBy("facility").agg(
        F.sum("days").alias("days"),
        try_divide(F.sum("covariation"), F.sum("variation")).alias(
            "trend_pct_per_year"
        ),
    )
    return trends.filter(col("days") >= min_days)
