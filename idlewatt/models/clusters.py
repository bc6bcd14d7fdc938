"""K-means clustering of plants by seasonal profile and of outages by duration, depth and timing."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    dayofyear,
    exp,
    expr,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from idlewatt.feeds import PLANT_KEY, UNIT
from idlewatt.functions.dates import DAYS_PER_YEAR
from idlewatt.functions.numeric import clamp, is_finite, percent_of
from idlewatt.functions.readings import BAND_LOWER_BOUNDS, is_offline
from idlewatt.operators.daily import (
    aggregate_consecutive_days,
    get_non_null_days,
    deduplicate_daily,
)
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

SEED = 7
MAX_ITERATIONS = 50
MONTHS = range(12)

SEASON_CLUSTERS = 6
SHAPE_CLUSTERS = 8
PLANNED_THRESHOLD_DAYS = 14
WEATHER_THRESHOLD_DAYS = 2.5
COLDEST_DAY_OF_YEAR = 20


def plant_season_clusters(
    spark: SparkSession, data_dir: str, *, num_clusters: int = SEASON_CLUSTERS
) -> DataFrame:
    """Cluster plants by their seasonal outage profile."""
    return cluster_by_season(Warehouse(spark, data_dir).plants(), num_clusters)


def cluster_by_season(
    plants: DataFrame, num_clusters: int = SEASON_CLUSTERS
) -> DataFrame:
    """Cluster plants by mean percent offline per calendar month.

    Only plants with data for all twelve months are included. ``distance`` is the Euclidean distance
    from a plant's monthly means to its cluster centroid.
    """
    by_month = sort_array(collect_list(struct("month_no", "percent")))
    profiles = (
        get_non_null_days(
            plants.filter(is_finite("percentOutage")), PLANT_KEY, "percentOutage"
        )
        .groupBy("facility", F.month("period").alias("month_no"))
        .agg(avg("percentOutage").alias("percent"))
        .groupBy("facility")
        .agg(by_month["percent"].alias("features"))
        .filter(size("features") == len(MONTHS))
    )
    clustered = _assign_kmeans_clusters(
        profiles.sortWithinPartitions("facility"), num_clusters, tolerance=0.05
    )
    centroids = clustered.groupBy("cluster_no").agg(
        array(*(expr(f"avg(features[{month}])") for month in MONTHS)).alias("centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(features[{month}] - centre[{month}], 2)" for month in MONTHS
    )
    return clustered.join(broadcast(centroids), "cluster_no").select(
        "facility", "cluster_no", sqrt(expr(squared_distance_sql)).alias("distance")
    )


def outage_kinds(
    spark: SparkSession, data_dir: str, *, num_clusters: int = SHAPE_CLUSTERS
) -> DataFrame:
    """Classify unit outages as planned maintenance, sudden trips, weather or other reductions."""
    warehouse = Warehouse(spark, data_dir)
    return classify_outages(warehouse.units(), warehouse.national(), num_clusters)


def classify_outages(
    units: DataFrame, national: DataFrame, num_clusters: int = SHAPE_CLUSTERS
) -> DataFrame:
    """Cluster outages and label each cluster from its averages, since the feeds provide no cause.

    Clusters with a high peak percent offline are ``planned_maintenance`` if long and
    ``sudden_trip`` if short. Low-peak clusters lasting several days in the hottest or coldest weeks
    are ``weather_reduction``. All others are ``other_reduction``.
    """
    clustered = _assign_kmeans_clusters(
        build_outage_features(units, national), num_clusters, tolerance=0.01
    )
    has_high_peak = avg("peak_pct") >= BAND_LOWER_BOUNDS["hi"]
    geomean_days = exp(avg(log("days")))
    kind = (
        when(
            has_high_peak & (geomean_days >= PLANNED_THRESHOLD_DAYS),
            "planned_maintenance",
        )
        .when(has_high_peak, "sudden_trip")
        .when(
            (geomean_days >= WEATHER_THRESHOLD_DAYS) & (avg("extremity") > 0),
            "weather_reduction",
        )
        .otherwise("other_reduction")
    )
    cluster_labels = clustered.groupBy("cluster_no").agg(kind.alias("kind"))
    return clustered.join(broadcast(cluster_labels), "cluster_no").select(
        *UNIT,
        "start_day",
        "end_day",
        "days",
        "peak_pct",
        "mean_pct",
        "cluster_no",
        "kind",
    )


def build_outage_features(units: DataFrame, national: DataFrame) -> DataFrame:
    """Return one row per outage, with ``features`` scaled to comparable ranges by fixed factors.

    The features are log duration, peak and mean percent offline, proximity of the start date to
    midwinter or midsummer, and the national percent offline during the outage, which is high in
    maintenance seasons.
    """
    outage_pct = coalesce("percentOutage", percent_of("outage", "capacity"), lit(0.0))
    offline_days = units.filter(is_offline()).withColumn(
        "depth", clamp(outage_pct, 0.0, 100.0)
    )
    national_daily = deduplicate_daily(national, [], "percentOutage").toDF(
        "period", "national_pct"
    )
    outages = aggregate_consecutive_days(
        deduplicate_daily(offline_days, UNIT, "depth").join(
            broadcast(national_daily), "period", "left"
        ),
        UNIT,
        F.max("depth").alias("peak_pct"),
        avg("depth").alias("mean_pct"),
        zeroifnull(avg("national_pct")).alias("national_pct"),
    )
    semiannual_phase = (dayofyear("start_day") - COLDEST_DAY_OF_YEAR) / (
        DAYS_PER_YEAR / 2
    )
    features = array(
        log("days"),
        col("peak_pct") / 40,
        col("mean_pct") / 80,
        col("extremity") * 0.6,
        clamp("national_pct", 0.0, 100.0) / 25,
    )
    with_seasonality = outages.withColumn("extremity", cos(semiannual_phase * math.tau))
    return with_seasonality.withColumn("features", features)


def _assign_kmeans_clusters(
    df: DataFrame, num_clusters: int, tolerance: float
) -> DataFrame:
    """Fit k-means and add ``cluster_no``. Converges when no centroid moves more than ``tolerance``."""
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("cluster_no", lit(0))
    vectors = df.withColumn("vector", array_to_vector(col("features")))
    kmeans = KMeans(
        featuresCol="vector",
        predictionCol="cluster_no",
        k=num_clusters,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
        # The default solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    return kmeans.fit(vectors).transform(vectors).drop("vector")
