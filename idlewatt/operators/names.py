"""Plant id to name lookup. Unit rows have no plant name, and names can change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from idlewatt.operators.joins import join_aggregate


def get_earliest_plant_names(plants_df: DataFrame) -> DataFrame:
    """Return each plant's earliest name. Null dates sort last, and ties use the smallest name.

    The first step is a hash aggregate that leaves one or two rows per plant. Aggregating strings
    requires a sort, which then only runs on that small result.
    """
    names_df = plants_df.groupBy("facility", "facilityName").agg(
        F.min("period").alias("since")
    )
    earliest = F.min(struct(col("since").isNull(), "since", "facilityName"))
    return names_df.groupBy("facility").agg(
        earliest["facilityName"].alias("facilityName")
    )


def with_plant_names(
    df: DataFrame, names_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``facilityName``, null by default for unknown plants. Aggregate ``df`` before calling.

    The lookup grows with the fleet, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    return join_aggregate(df, names_df, ["facility"], how)
