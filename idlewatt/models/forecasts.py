"""Daily national and monthly per-plant forecasts of percent offline."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    dayofyear,
    exp,
    explode,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from idlewatt.feeds import PLANT_KEY
from idlewatt.functions.dates import (
    DAYS_PER_YEAR,
    day_literal,
    month_index,
    month_label,
    month_from_index,
)
from idlewatt.functions.numeric import clamp, is_finite
from idlewatt.models import PREDICTION_DECIMALS
from idlewatt.operators.daily import get_non_null_days, deduplicate_daily
from idlewatt.parameters import Day, parse_optional_date, parse_required_date
from idlewatt.session import cached, materialize
from idlewatt.sources.warehouse import Warehouse

SEASON_WIDTH_DAYS = 7

# Units are overhauled every 12, 18 or 24 months, plus or minus one month.
CYCLE_LAGS = ((12,), (11, 13), (18,), (17, 19), (24,), (23, 25))
LEVEL_PRIOR_MONTHS = 6
TRAINING_HORIZON_MONTHS = 12

# Divided by the training row count, so small fleets are regularised towards the seasonal mean.
RIDGE_PENALTY = 5000.0


def national_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: Day, until: Day = None
) -> DataFrame:
    """Forecast the daily national percent offline from its seasonal profile.

    Returns a row for each observed day from ``cutoff`` onwards, plus all days up to ``until`` if
    provided.
    """
    return forecast_national(Warehouse(spark, data_dir).national(), cutoff, until)


def forecast_national(national: DataFrame, cutoff: Day, until: Day = None) -> DataFrame:
    """Forecast by applying Gaussian kernel smoothing to the training data by day of year.

    Weights have a positive floor, so seasons without training data fall back to the overall mean.
    The seasonal profile has at most 366 rows and is broadcast.
    """
    cutoff_date = day_literal(parse_required_date(cutoff, "cutoff"))
    valid_readings = national.filter(is_finite("percentOutage"))
    daily = deduplicate_daily(valid_readings, [], "percentOutage").toDF(
        "period", "actual_pct"
    )

    day_diff = F.abs(col("day_no") - col("seen_on"))
    scaled_distance = least(day_diff, DAYS_PER_YEAR - day_diff) / SEASON_WIDTH_DAYS
    weight = exp(-(scaled_distance**2) / 2) + 1e-9
    seasonal_profile = (
        daily.filter(col("period") < cutoff_date)
        .groupBy(dayofyear("period").alias("seen_on"))
        .agg(F.sum("actual_pct").alias("total"), count("*").alias("days"))
        .withColumn("day_no", explode(sequence(lit(1), lit(366))))
        .groupBy("day_no")
        .agg(
            _to_forecast_pct(F.sum(weight * col("total")) / F.sum(weight * col("days")))
        )
    )

    if end_date := parse_optional_date(until, "until"):
        date_spine = explode(sequence(cutoff_date, day_literal(end_date))).alias(
            "period"
        )
        daily = daily.join(
            national.sparkSession.range(1).select(date_spine), "period", "full"
        )
    scoring_df = daily.filter(col("period") >= cutoff_date).withColumn(
        "day_no", dayofyear("period")
    )
    return scoring_df.join(broadcast(seasonal_profile), "day_no").drop("day_no")


def plant_monthly_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: Day, until: Day = None
) -> DataFrame:
    """Forecast each plant's monthly mean percent offline from plant and fleet history.

    Returns a row for each observed month from the ``cutoff`` month onwards, plus all months up to
    ``until`` if provided. Plants with no earlier history are excluded.
    """
    return forecast_plants(Warehouse(spark, data_dir).plants(), cutoff, until)


def forecast_plants(plants: DataFrame, cutoff: Day, until: Day = None) -> DataFrame:
    """Forecast the fleet seasonal mean plus a residual from a ridge regression shared by all plants.

    The regression is trained on the year before the cutoff, using features as of the start of that
    year. If there is no earlier history, the forecast falls back to the seasonal mean.
    """
    cutoff_date = parse_required_date(cutoff, "cutoff")
    origin = cutoff_date.year * 12 + cutoff_date.month - 1
    monthly = materialize(
        get_non_null_days(
            plants.filter(is_finite("percentOutage")), PLANT_KEY, "percentOutage"
        )
        .groupBy("facility", month_index("period").alias("index"))
        .agg(avg("percentOutage").alias("actual_pct"))
    )
    history = monthly.filter(col("index") < origin)
    if end_date := parse_optional_date(until, "until"):
        month_spine = explode(sequence(lit(origin), month_index(day_literal(end_date))))
        future_months = (
            history.select("facility").distinct().withColumn("index", month_spine)
        )
        monthly = monthly.join(future_months, ["facility", "index"], "full")

    train_df = _build_features_as_of(history, origin - TRAINING_HORIZON_MONTHS)
    scoring_df = _build_features_as_of(monthly, origin)
    with cached(
        train_df.selectExpr("features", "actual_pct - seasonal AS label")
    ) as labelled_df:
        if num_examples := labelled_df.count():
            regression = LinearRegression(
                regParam=RIDGE_PENALTY / num_examples, solver="normal"
            )
            predictions = regression.fit(labelled_df).transform(scoring_df)
        else:
            predictions = scoring_df.withColumn("prediction", lit(0.0))
    return predictions.select(
        "facility",
        month_label(month_from_index("index")).alias("month"),
        "actual_pct",
        _to_forecast_pct(col("seasonal") + col("prediction")),
    )


def _build_features_as_of(monthly: DataFrame, origin: int) -> DataFrame:
    """Build ``seasonal`` and ``features`` for plant-months from ``origin`` on, using earlier data.

    The features are the plant's deviations from the fleet seasonal mean: overall, in the month
    before ``origin``, and at each overhaul cycle lag. Each also has a seasonal interaction term,
    because overhauls are concentrated in certain seasons.
    """
    index = col("index")
    history = monthly.filter(index < origin)
    means = dict(
        history.rollup((index % 12).alias("season")).avg("actual_pct").collect()
    )
    seasonal_mean = lit(
        [means.get(season, means.get(None, 0.0)) for season in range(12)]
    )[index % 12]

    deviation = col("actual_pct") - seasonal_mean
    plant_deviations = history.groupBy("facility").agg(
        map_from_entries(collect_list(struct(index, deviation))).alias("deviations"),
        (F.sum(deviation) / (count("*") + LEVEL_PRIOR_MONTHS)).alias("level"),
    )

    def get_residual(month: Column | int) -> Column:
        return zeroifnull(col("deviations")[month] - col("level"))

    base_features = array(
        "level",
        get_residual(origin - 1) * F.pow(0.5, index - origin),
        *(sum(get_residual(index - lag) for lag in lags) for lags in CYCLE_LAGS),
    )
    seasonal_interactions = transform(
        "signals", lambda signal: signal * col("seasonal")
    )
    return (
        monthly.filter(index >= origin)
        .join(plant_deviations, "facility")
        .withColumns({"seasonal": seasonal_mean, "signals": base_features})
        .withColumn(
            "features", array_to_vector(concat("signals", seasonal_interactions))
        )
    )


def _to_forecast_pct(percent: Column) -> Column:
    return F.round(clamp(percent, 0.0, 100.0), PREDICTION_DECIMALS).alias(
        "forecast_pct"
    )
