"""Classify outage causes, training on the small subset labelled by operator reports."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    count,
    crc32,
    dayofyear,
    element_at,
    expr,
    lit,
    trunc,
)

from idlewatt.feeds import CAUSES, REPORTS_TABLE, UNIT, UNITS
from idlewatt.models import PREDICTION_DECIMALS
from idlewatt.models.clusters import SEED, build_outage_features
from idlewatt.operators.daily import drop_null_keys
from idlewatt.operators.joins import join_aggregate
from idlewatt.operators.merge import get_latest_records
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

# Hold out the reports of one in N plants from training for model evaluation.
HOLDOUT_MODULUS = 5
TREE_DEPTH = 7
MIN_OUTAGES_PER_LEAF = 5
REPORT_ORDER = ("filed_at", "report_id", "cause")


def outage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely cause of each unit outage alongside its reported cause, if any."""
    warehouse = Warehouse(spark, data_dir)
    return infer_causes(
        warehouse.units(), warehouse.national(), warehouse.read(REPORTS_TABLE)
    )


def infer_causes(
    units: DataFrame, national: DataFrame, reports: DataFrame
) -> DataFrame:
    """Predict outage causes with a decision tree fitted on shape and timing features.

    The training set is all reported outages that are not ``held_out``. ``confidence`` is the
    fraction of training outages in the same leaf labelled with ``likely_cause``. A high-confidence
    prediction that differs from ``reported_cause`` suggests an incorrect report. Without training
    data, ``likely_cause`` and ``confidence`` are null.
    """
    outage_features = materialize(build_outage_features(units, national))
    start_counts = outage_features.groupBy("facility", "start_day").agg(
        count("*").alias("stopped_together")
    )
    features = concat("features", array("stopped_together", dayofyear("start_day")))
    outages = materialize(
        join_aggregate(outage_features, start_counts, ["facility", "start_day"])
        .join(
            get_reported_causes(outage_features, reports), [*UNIT, "start_day"], "left"
        )
        .withColumns(
            {"features": features, "held_out": crc32("facility") % HOLDOUT_MODULUS == 0}
        )
    ).withColumn("features", array_to_vector(col("features")))

    label = array_position(lit(list(CAUSES)), col("reported_cause"))
    train_df = outages.filter("reported_cause IS NOT NULL AND NOT held_out")
    cause = confidence = lit(None)
    if not train_df.isEmpty():
        classifier = DecisionTreeClassifier(
            maxDepth=TREE_DEPTH,
            minInstancesPerNode=MIN_OUTAGES_PER_LEAF,
            maxBins=128,
            seed=SEED,
        )
        outages = classifier.fit(train_df.withColumn("label", label)).transform(outages)
        cause = element_at(lit(list(CAUSES)), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return outages.select(
        *UNIT,
        "start_day",
        "end_day",
        "days",
        "reported_cause",
        "held_out",
        cause.cast("string").alias("likely_cause"),
        F.round(confidence.cast("double"), PREDICTION_DECIMALS).alias("confidence"),
    )


def get_reported_causes(outages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the last-filed ``reported_cause`` for each outage with a report in its date range.

    Reports with an unknown cause or no matching outage are ignored. Both sides of the join have at
    most one row per unit and day, and the join key is unit and month.
    """
    valid_reports = drop_null_keys(reports, UNIT).filter(col("cause").isin(*CAUSES))
    daily_reports = get_latest_records(
        valid_reports, UNITS.key, REPORT_ORDER
    ).withColumn("month", trunc("period", "month"))
    months = expr(
        "explode(sequence(trunc(start_day, 'month'), end_day, INTERVAL 1 MONTH))"
    )
    joined = outages.withColumn("month", months).join(daily_reports, [*UNIT, "month"])
    matched_reports = joined.filter("period BETWEEN start_day AND end_day")
    return get_latest_records(
        matched_reports, [*UNIT, "start_day"], REPORT_ORDER
    ).selectExpr(*UNIT, "start_day", "cause AS reported_cause")
