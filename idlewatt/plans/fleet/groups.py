"""Group plants into connected components by shared names or shared full outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
)

from idlewatt.feeds import PLANT_KEY
from idlewatt.functions.readings import FULL_OUTAGE_PERCENT
from idlewatt.operators.components import group_by_shared_tokens
from idlewatt.operators.daily import aggregate_consecutive_days, drop_null_keys
from idlewatt.operators.joins import join_aggregate
from idlewatt.parameters import Day
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse


def plant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plant IDs linked by shared names and renames, which name-based reports conflate."""
    return group_by_shared_names(Warehouse(spark, data_dir).plants())


def group_by_shared_names(plants: DataFrame) -> DataFrame:
    """Assign each plant a group by shared non-empty names; unlinked plants are singleton groups."""
    names_df = plants.select("facility", nullif("facilityName", lit("")).alias("name"))
    return group_by_shared_tokens(names_df, "facility", "name")


def common_cause_groups(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Group plants that repeatedly stop and restart on the same days, suggesting a common cause."""
    return group_by_shared_stops(Warehouse(spark, data_dir).plants(start, end))


def group_by_shared_stops(plants: DataFrame) -> DataFrame:
    """Group plants sharing at least two identical full-outage intervals; omit unlinked plants.

    This avoids a self-join on plants, which a fleet-wide outage would make quadratic. Instead,
    each (earlier, later) pair of a plant's intervals becomes a token, and plants with the same
    token are linked. Only intervals shared with another plant are used, and the date range bounds
    the number of intervals per plant, so the cost is linear in the number of plants.
    """
    full_outage_df = drop_null_keys(plants, PLANT_KEY).filter(
        col("percentOutage") >= FULL_OUTAGE_PERCENT
    )
    runs_df = aggregate_consecutive_days(
        full_outage_df.select("facility", "period").distinct(), PLANT_KEY
    )
    intervals_df = materialize(
        runs_df.select("facility", struct("start_day", "end_day").alias("stop"))
    )
    shared_intervals_df = intervals_df.groupBy("stop").count().filter(col("count") > 1)
    tokens_df = (
        join_aggregate(intervals_df, shared_intervals_df, ["stop"], "left_semi")
        .groupBy("facility")
        .agg(sort_array(collect_list("stop")).alias("stops"))
        .select("facility", "stops", posexplode("stops").alias("place", "later"))
        .withColumn("earlier", explode(F.slice("stops", 1, "place")))
        .select("facility", struct("earlier", "later").alias("token"))
    )
    return group_by_shared_tokens(tokens_df, "facility", "token").filter(
        col("group_size") > 1
    )
