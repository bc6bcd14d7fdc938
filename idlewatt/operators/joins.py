"""Join helpers for very large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, when, xxhash64

from idlewatt.functions import ColumnOrName

# Maximum number of 8-byte row fingerprints to broadcast.
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing Spark's skew join optimization.

    Spark splits skewed partitions only if both sides come directly from a shuffle. An aggregate
    is already partitioned by its key, so it would not be reshuffled, and all rows of a hot key
    would be joined in one task. Adding the key's hash to the join key forces a new shuffle.
    """
    key_hash = F.hash(*on)
    left_df = rows.withColumn("_hash", key_hash)
    right_df = aggregate_df.withColumn("_hash", key_hash)
    return left_df.join(right_df, [*on, "_hash"], how).drop("_hash")


def narrow(
    rows: DataFrame, wanted: DataFrame, on: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Semi join ``rows`` to ``wanted``, which has ``count`` rows, using ``on`` as the join key.

    Uses a broadcast join up to ``MAX_BROADCAST_FINGERPRINTS`` rows and a shuffle join above that.
    Rows are matched by fingerprint, so there are no false negatives, but a rare hash collision
    can produce false positives.
    """
    return _join_on_fingerprint(rows, wanted, on, count, "left_semi")


def narrow_in_place(
    rows: DataFrame,
    wanted: DataFrame,
    on: Sequence[ColumnOrName],
    crowded: Column | None,
) -> DataFrame:
    """Apply :func:`narrow` without a shuffle, at the cost of keeping all rows in hot partitions.

    ``crowded`` comes from :func:`build_hot_partition_predicate`, which bounds the broadcast size.
    """
    if crowded is not None:
        # All rows in hot partitions share one fingerprint, so one representative row is enough.
        on = [when(~crowded, xxhash64(*on))]
        wanted = wanted.filter(~crowded).union(wanted.filter(crowded).limit(1))
    return narrow(rows, wanted, on, MAX_BROADCAST_FINGERPRINTS)


def build_hot_partition_predicate(
    wanted: DataFrame, partition_col: Column, count: int
) -> Column | None:
    """Build a predicate for the largest partitions to exclude so the rest can be broadcast.

    ``partition_col`` must be numeric, non-null and low-cardinality. Returns ``None`` if all
    ``count`` rows fit within the broadcast limit.
    """
    if count <= MAX_BROADCAST_FINGERPRINTS:
        return None
    sizes = dict(wanted.groupBy(partition_col).count().collect())
    partitions = sorted(sizes, key=lambda p: (sizes[p], p))
    running_totals = accumulate(sizes[p] for p in partitions)
    return partition_col.isin(
        [
            p
            for p, total in zip(partitions, running_totals)
            if total > MAX_BROADCAST_FINGERPRINTS
        ]
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Run an exact anti join against ``count`` keys.

    If the keys fit within the broadcast limit, only candidate matches are shuffled.
    """
    if count > MAX_BROADCAST_FINGERPRINTS:
        return join_aggregate(rows, keys.hint("merge"), keys.columns, "left_anti")
    unmatched_df = _join_on_fingerprint(rows, keys, keys.columns, count, "left_anti")
    candidates_df = narrow(rows, keys, keys.columns, count)
    return unmatched_df.unionByName(
        join_aggregate(candidates_df, keys, keys.columns, "left_anti")
    )


def _join_on_fingerprint(
    rows: DataFrame,
    other_df: DataFrame,
    on: Sequence[ColumnOrName],
    count: int,
    how: str,
) -> DataFrame:
    fingerprint = xxhash64(*on).alias("_fingerprint")
    rows = rows.select("*", fingerprint)
    fingerprints_df = other_df.select(fingerprint)
    if count <= MAX_BROADCAST_FINGERPRINTS:
        joined_df = rows.join(broadcast(fingerprints_df), "_fingerprint", how)
    else:
        joined_df = join_aggregate(
            rows, fingerprints_df.distinct().hint("merge"), ["_fingerprint"], how
        )
    return joined_df.drop("_fingerprint")
