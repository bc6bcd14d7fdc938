"""Change point detection for sustained shifts in a plant's monthly outage behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from idlewatt.feeds import PLANT_KEY
from idlewatt.functions.dates import month_index, month_from_index, month_start
from idlewatt.functions.readings import FULL_OUTAGE_PERCENT
from idlewatt.models import PREDICTION_DECIMALS
from idlewatt.operators.daily import deduplicate_daily, with_run_id
from idlewatt.operators.day_masks import build_month_masks
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

# Overhauls take substantial capacity offline for weeks. Longer outages count as a sustained regime.
OVERHAUL_DAYS = (18, 90)
OVERHAUL_MIN_PCT = 20

COMPARED_MONTHS = 12
MIN_COMPARED_MONTHS = 8
MIN_DAYS_IN_MONTH = 10
VARIANCE_FLOOR = 0.01
MIN_STRENGTH = 3.5
# Pseudo-count that shrinks the fleet mean towards zero, so a few plants aren't their own baseline.
FLEET_PRIOR = 10


def regime_changes(
    spark: SparkSession, data_dir: str, *, min_strength: float = MIN_STRENGTH
) -> DataFrame:
    """Return the months that start a sustained change in a plant's outage frequency or depth."""
    return detect_change_points(Warehouse(spark, data_dir).plants(), min_strength)


def detect_change_points(
    plants: DataFrame, min_strength: float = MIN_STRENGTH
) -> DataFrame:
    """Detect each plant's change points as local maxima of a sliding two-sample t-statistic.

    After subtracting the monthly fleet baseline, the year starting at each month is compared with
    the previous year, which cancels out the plant's own seasonality. Every signal from
    :func:`compute_monthly_signals` is tested, and each change is reported once, under its strongest
    ``signal``. ``before_pct`` and ``after_pct`` are that signal's means over the two years, and
    ``strength`` is the absolute t-statistic.
    """
    monthly = materialize(compute_monthly_signals(plants)).withColumn(
        "level", sqrt("share")
    )
    fleet_mean = (F.sum("level") / (count("*") + FLEET_PRIOR)).alias("fleet")
    baseline = broadcast(monthly.groupBy("signal", "index").agg(fleet_mean))
    residuals = monthly.join(baseline, ["signal", "index"]).withColumn(
        "level", expr("level - fleet")
    )

    signal_window = Window.partitionBy("facility", "signal").orderBy("index")
    windows = {
        "before": signal_window.rangeBetween(-COMPARED_MONTHS, -1),
        "after": signal_window.rangeBetween(0, COMPARED_MONTHS - 1),
    }
    aggs = {
        "months": count("*"),
        "level": avg("level"),
        "variance": var_samp("level"),
        "pct": avg(col("share") * 100),
    }
    window_stats = residuals.withColumns(
        {
            f"{side}_{name}": aggs[name].over(windows[side])
            for side in windows
            for name in aggs
        }
    ).filter(least("before_months", "after_months") >= MIN_COMPARED_MONTHS)

    shift_variance = sum(
        expr(f"({side}_variance + {VARIANCE_FLOOR}) / {side}_months")
        for side in windows
    )
    level_shift = col("after_level") - col("before_level")
    strength = F.round(F.abs(level_shift) / sqrt(shift_variance), PREDICTION_DECIMALS)
    rank_key = struct("strength", "index", "signal")
    peak_window = signal_window.partitionBy("facility").rangeBetween(
        1 - COMPARED_MONTHS, COMPARED_MONTHS - 1
    )
    return (
        window_stats.filter(level_shift * (col("after_pct") - col("before_pct")) > 0)
        .withColumn("strength", strength)
        .withColumn("is_peak", rank_key == F.max(rank_key).over(peak_window))
        .filter(col("is_peak") & (col("strength") >= min_strength))
        .select(
            "facility",
            month_from_index("index").alias("change_day"),
            "signal",
            when(level_shift > 0, "worse").otherwise("better").alias("direction"),
            "before_pct",
            "after_pct",
            "strength",
        )
    )


def compute_monthly_signals(plants: DataFrame) -> DataFrame:
    """Compute a ``share`` per plant, month ``index`` and ``signal``, excluding overhauls.

    The signals are ``frequency`` (fraction of days with an outage), ``depth`` (mean fraction of
    capacity offline on those days) and ``mean_offline`` (mean fraction offline over all days).
    """
    outage_pct = col("percentOutage")
    in_overhaul = col("in_overhaul")
    outage_window = Window.partitionBy("facility", "run")
    has_overhaul_duration = count("*").over(outage_window).between(*OVERHAUL_DAYS)
    offline_fraction = least(outage_pct / FULL_OUTAGE_PERCENT, lit(1.0))
    monthly_outages = (
        with_run_id(
            deduplicate_daily(
                plants.filter(outage_pct > 0), PLANT_KEY, "percentOutage"
            ),
            PLANT_KEY,
        )
        .withColumn(
            "in_overhaul",
            has_overhaul_duration
            & (F.max(outage_pct).over(outage_window) >= OVERHAUL_MIN_PCT),
        )
        .groupBy("facility", month_start("period").alias("month"))
        .agg(
            count_if(in_overhaul).alias("overhaul_days"),
            count_if(~in_overhaul).alias("disturbed"),
            F.sum(when(~in_overhaul, offline_fraction)).alias("lost"),
        )
    )
    unpivot_sql = """stack(3,
        'frequency', disturbed / days,
        'depth', try_divide(lost, disturbed),
        'mean_offline', lost / days) AS (signal, share)"""
    return (
        build_month_masks(plants.filter(outage_pct.isNotNull()), PLANT_KEY)
        .join(monthly_outages, ["facility", "month"], "left")
        .fillna(0)
        .withColumn("days", bit_count("reported") - col("overhaul_days"))
        .filter(col("days") >= MIN_DAYS_IN_MONTH)
        .select("facility", month_index("month").alias("index"), expr(unpivot_sql))
        .dropna(subset="share")
    )
