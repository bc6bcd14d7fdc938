"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from idlewatt.operators.joins import join_aggregate
from idlewatt.session import checkpoint, materialize


def group_by_shared_tokens(df: DataFrame, member_col: str, token_col: str) -> DataFrame:
    """Assign a ``group_id`` and ``group_size`` to members transitively linked by shared tokens.

    ``group_id`` is the smallest member. Members sharing a token are linked to the smallest of them
    rather than pairwise, so even a token shared by all members adds only one edge per member.
    """
    df = materialize(df.select(col(member_col).alias("node"), token_col).distinct())
    hubs_df = df.groupBy(token_col).agg(F.min("node").alias("smaller"))
    edges_df = (
        join_aggregate(df, hubs_df, [token_col])
        .filter("smaller < node")
        .select("node", "smaller")
    )
    self_loops_df = df.select("node", col("node").alias("smaller"))
    labels_df = (
        find_connected_components(edges_df)
        .unionByName(self_loops_df)
        .groupBy(col("node").alias(member_col))
        .agg(F.min("smaller").alias("group_id"))
    )
    sizes_df = labels_df.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_aggregate(labels_df, sizes_df, ["group_id"]).select(
        member_col, "group_id", "group_size"
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewire ``(node, smaller)`` edges until every node points to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest path, and
    the edge count never grows. Neighbourhoods are aggregated and joined, never collected into
    lists, so high-degree nodes are spread across tasks. Each iteration is checkpointed.
    """
    edges_df = checkpoint(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("smaller")).toDF("smaller", "least")
    )
    joined_df = join_aggregate(edges_df, min_neighbours_df, ["smaller"], "left")
    return joined_df.selectExpr("node", "coalesce(least, smaller) AS smaller")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("smaller").alias("least"))
    joined_df = join_aggregate(edges_df, min_neighbours_df, ["node"])
    rewired_df = joined_df.selectExpr(
        "if(smaller = least, node, smaller) AS node", "least AS smaller"
    )
    return rewired_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees_df.filter("points AND n > 1").isEmpty()
