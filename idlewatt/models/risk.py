"""Predict whether a unit at full power will lose at least half its capacity within a week."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofyear,
    expr,
    last_day,
    lead,
    least,
    lit,
    log2,
    when,
    zeroifnull,
)

from idlewatt.feeds import UNIT, UNITS
from idlewatt.functions.dates import day_literal
from idlewatt.functions.readings import BAND_LOWER_BOUNDS, is_offline, is_online
from idlewatt.models import PREDICTION_DECIMALS
from idlewatt.operators.daily import unpack_months
from idlewatt.operators.day_masks import (
    intersect_masks,
    lag_mask,
    day_bit,
    mask_contains,
    monthly_window,
    last_day_in_mask,
    build_month_masks,
    subtract_mask,
)
from idlewatt.parameters import Day, parse_required_date
from idlewatt.session import cached, materialize
from idlewatt.sources.warehouse import Warehouse

HORIZON_DAYS = 7
OVERHAUL_DAYS_IN_MONTH = 12
FEATURES = ("fortnight", "since_overhaul", "since_stop", "stop_interval")

# Smoothing prior: a unit with no history is assumed to have PRIOR_STOPS stops in PRIOR_DAYS days.
PRIOR_STOPS = 2
PRIOR_DAYS = 200

RIDGE_PENALTY = 0.002


def unit_outage_risk(
    spark: SparkSession, data_dir: str, *, cutoff: Day, include_pending: bool = False
) -> DataFrame:
    """Return the risk of a stop within the next week for each online unit-day from ``cutoff`` on.

    ``include_pending`` adds the table's last week, for which ``went_down`` is not known yet.
    """
    return score_stop_risk(Warehouse(spark, data_dir).units(), cutoff, include_pending)


def score_stop_risk(
    units_df: DataFrame, cutoff: Day, include_pending: bool = False
) -> DataFrame:
    """Score unit-days with a logistic regression fit on label windows that end before the cutoff.

    The features are binned, so the training data is aggregated to counts per combination of bins.
    The solver iterates over that small aggregate regardless of the table size.
    """
    cutoff_date = day_literal(parse_required_date(cutoff, "cutoff"))
    history_df = materialize(build_unit_month_history(units_df))
    horizon_end = date_add("period", HORIZON_DAYS)
    is_label_known = horizon_end <= units_df.select(F.max("period")).scalar()

    recent_df = build_risk_features(history_df.filter(last_day("month") >= cutoff_date))
    scoring_df = recent_df.filter(col("period") >= cutoff_date)
    scoring_df = scoring_df.withColumn(
        "went_down", when(is_label_known, col("went_down"))
    )
    if not include_pending:
        scoring_df = scoring_df.filter(is_label_known)

    train_df = (
        build_risk_features(history_df.filter(col("month") < cutoff_date))
        .filter(horizon_end < cutoff_date)
        .groupBy(*FEATURES)
        .agg(count("*").alias("days"), count_if("went_down").alias("stops"))
    )
    with cached(train_df):
        days, stops = train_df.agg(
            *(zeroifnull(F.sum(name)) for name in ("days", "stops"))
        ).first()
        if 0 < stops < days:
            model = _build_logistic_pipeline().fit(
                train_df.withColumn("label", expr("stops / days"))
            )
            scored_df = model.transform(scoring_df)
        else:
            scored_df = scoring_df.withColumn(
                "prediction", lit((stops + 1) / (days + 2))
            )
    risk = F.round("prediction", PREDICTION_DECIMALS).alias("risk")
    return scored_df.select(*UNITS.key, "went_down", risk)


def build_unit_month_history(units_df: DataFrame) -> DataFrame:
    """Build day masks per unit and month, with cumulative statistics over all prior months.

    Every daily feature can be derived from these rows, which avoids windows over daily data.
    """
    window = monthly_window(UNIT)
    prior_months = window.rowsBetween(Window.unboundedPreceding, -1)
    is_down = col("percentOutage") >= BAND_LOWER_BOUNDS["hi"]
    has_next_month = lead("month").over(window) == add_months("month", 1)
    masks_df = build_month_masks(
        units_df, UNIT, online=is_online(), offline=is_offline(), down=is_down
    )
    return masks_df.withColumn(
        "stops", subtract_mask("down", lag_mask("down", UNIT))
    ).withColumns(
        {
            "online": subtract_mask("online", "offline"),
            "next_down": when(has_next_month, lead("down").over(window)).otherwise(0),
            "days_before": zeroifnull(F.sum(bit_count("reported")).over(prior_months)),
            "stops_before": zeroifnull(F.sum(bit_count("stops")).over(prior_months)),
            "last_down": F.max(last_day_in_mask("down")).over(prior_months),
            "last_overhaul": F.max(_overhaul_end(col("down"))).over(prior_months),
        }
    )


def build_risk_features(history_df: DataFrame) -> DataFrame:
    """Build the ``went_down`` label and point-in-time features for every online unit-day.

    The features are the time of year, the time since the last overhaul, the time since the last
    stop, and the mean interval between stops. None of them uses future data.
    """
    daily_df = unpack_months(history_df, history_df.columns).filter(
        mask_contains("online", "period")
    )
    prior_days = day_bit("period") - 1
    prior_down = intersect_masks("down", prior_days)
    since_stop = datediff("period", coalesce(last_day_in_mask(prior_down), "last_down"))
    since_overhaul = datediff(
        "period", coalesce(_overhaul_end(prior_down), "last_overhaul")
    )
    stop_count = (
        col("stops_before")
        + bit_count(intersect_masks("stops", prior_days))
        + PRIOR_STOPS
    )
    day_count = (
        col("days_before")
        + bit_count(intersect_masks("reported", prior_days))
        + PRIOR_DAYS
    )
    bins = (
        dayofyear("period") / 14,
        least(zeroifnull(since_overhaul / 28 + 1), lit(30)),
        zeroifnull(log2(since_stop + 1) + 1),
        log2(day_count / stop_count) * 2,
    )
    future_down_sql = (
        "shiftright(down | shiftleft(next_down, day(last_day(month))), day(period))"
    )
    went_down = expr(f"{future_down_sql} & {2**HORIZON_DAYS - 1} <> 0 AS went_down")
    features = (value.cast("int").alias(name) for name, value in zip(FEATURES, bins))
    return daily_df.select(*UNITS.key, went_down, *features)


def _overhaul_end(down_mask: Column) -> Column:
    return when(
        bit_count(down_mask) >= OVERHAUL_DAYS_IN_MONTH, last_day_in_mask(down_mask)
    )


def _build_logistic_pipeline() -> Pipeline:
    encoded_cols = [f"{name}_flags" for name in FEATURES]
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=list(FEATURES), outputCols=encoded_cols, handleInvalid="keep"
            ),
            VectorAssembler(inputCols=encoded_cols, outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", weightCol="days", regParam=RIDGE_PENALTY, tol=1e-3
            ),
        ]
    )
