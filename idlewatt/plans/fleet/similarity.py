"""Approximate nearest-neighbour search for plants with similar sets of offline days."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from idlewatt.feeds import PLANT_KEY
from idlewatt.functions.readings import is_offline
from idlewatt.operators.daily import unpack_months
from idlewatt.operators.day_masks import intersect_masks, build_month_masks
from idlewatt.operators.joins import join_aggregate
from idlewatt.operators.paging import with_row_numbers
from idlewatt.parameters import Day, check_count
from idlewatt.session import materialize
from idlewatt.sources.warehouse import Warehouse

MIN_SIMILARITY = 0.5
SIGNATURE_LENGTH = 6
HASH_POOL_SIZE = 64
NUM_ORDERINGS = 64
NUM_NEIGHBOURS = 2


def similar_outage_plants(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = None,
    end: Day = None,
    orderings: int = NUM_ORDERINGS,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Find each plant's closest match by offline days, to detect overlapping maintenance schedules.

    Each plant is compared with ``neighbours`` plants on either side in each of ``orderings`` sort
    orders. Increasing either improves recall at a proportional cost.
    """
    plants = Warehouse(spark, data_dir).plants(start, end)
    return match_similar_schedules(plants, orderings=orderings, neighbours=neighbours)


def match_similar_schedules(
    plants: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    orderings: int = NUM_ORDERINGS,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Match plants by the Jaccard similarity of their sets of offline days.

    Each set is stored as one bitmask per month. Plants with identical sets are matched directly
    and deduplicated. The distinct sets are then searched as in an LSH forest (Bawa et al., 2005).
    The search may miss the best match, but the reported similarity is exact. The result does not
    depend on input partitioning.
    """
    check_count(orderings, "orderings")
    check_count(neighbours, "neighbours")
    schedules = materialize(
        build_month_masks(plants.filter(is_offline()), PLANT_KEY)
        .groupBy("facility")
        .agg(
            sort_array(collect_list(struct("month", "reported"))).alias("months"),
            F.sum(bit_count("reported")).alias("days"),
        )
    )
    deduped = materialize(
        schedules.groupBy("months", "days").agg(
            F.min("facility").alias("first"), F.max("facility").alias("last")
        )
    )
    exact_matches = join_aggregate(
        schedules, deduped.filter("first < last"), ["months"]
    ).selectExpr(
        "facility",
        "if(facility = first, last, first) AS match_facility",
        "1D AS similarity",
    )

    day_sets = deduped.select(col("first").alias("facility"), "months", "days")
    candidates = _find_candidate_pairs(
        _compute_minhash_signatures(day_sets, orderings), neighbours, min_similarity
    )
    scored = _with_jaccard_similarity(candidates, day_sets)
    symmetric_pairs = scored.filter(col("similarity") >= min_similarity).selectExpr(
        "stack(2, one, other, other, one) AS (facility, match_facility)", "similarity"
    )
    best_match = F.min(
        struct(-col("similarity"), "match_facility", "similarity")
    ).alias("best")
    matches = (
        exact_matches.unionByName(symmetric_pairs).groupBy("facility").agg(best_match)
    )
    return matches.select("facility", "best.match_facility", "best.similarity")


def _compute_minhash_signatures(day_sets: DataFrame, orderings: int) -> DataFrame:
    """Compute one MinHash ``signature`` per set and ``ordering`` from a shared pool of hashes."""
    rng = random.Random(0)
    hash_indices = [
        rng.sample(range(HASH_POOL_SIZE), SIGNATURE_LENGTH) for _ in range(orderings)
    ]
    index_arrays = from_json(lit(str(hash_indices)), "array<array<int>>")

    pool_sql = ", ".join(f"min(hash({seed}, period))" for seed in range(HASH_POOL_SIZE))
    pools = materialize(
        unpack_months(
            day_sets.select("facility", "days", inline("months")), ["facility", "days"]
        )
        .groupBy("facility", "days")
        .agg(expr(f"array({pool_sql}) AS pool"))
    )
    signature_sql = ", ".join(
        f"pool[choice[{index}]]" for index in range(SIGNATURE_LENGTH)
    )
    return pools.select(
        "*", posexplode(index_arrays).alias("ordering", "choice")
    ).selectExpr(
        "ordering",
        f"array({signature_sql}) AS signature",
        "xxhash64(ordering, facility) AS shuffled",
        "facility",
        "days",
    )


def _find_candidate_pairs(
    signatures: DataFrame, neighbours: int, min_similarity: float
) -> DataFrame:
    """Return pairs of similarly sized sets that are neighbours in at least one ordering.

    Similar sets share long signature prefixes, so they sort close together. Each ordering yields
    a bounded number of pairs per set, regardless of how many sets share a prefix.
    """
    numbered = with_row_numbers(signatures, signatures.columns).select(
        "row_no", "ordering", "facility", "days"
    )
    neighbour_row_no = explode(sequence(col("row_no") + 1, col("row_no") + neighbours))
    neighbour_rows = numbered.toDF("row_no", "ordering", "next_facility", "next_days")
    return (
        numbered.withColumn("row_no", neighbour_row_no)
        .join(neighbour_rows, ["row_no", "ordering"])
        .filter(
            least("days", "next_days") / greatest("days", "next_days") >= min_similarity
        )
        .select(
            least("facility", "next_facility").alias("one"),
            greatest("facility", "next_facility").alias("other"),
        )
        .distinct()
    )


def _with_jaccard_similarity(pairs: DataFrame, day_sets: DataFrame) -> DataFrame:
    masks = day_sets.select("facility", map_from_entries("months"), "days")
    left = masks.toDF("one", "ours", "days")
    right = masks.toDF("other", "theirs", "their_days")

    def add_month_overlap(acc: Column, entry: Column) -> Column:
        return acc + zeroifnull(
            bit_count(intersect_masks(entry["value"], col("theirs")[entry["key"]]))
        )

    intersection_size = aggregate(map_entries("ours"), lit(0), add_month_overlap)
    joined = (
        pairs.join(left, "one")
        .join(right, "other")
        .withColumn("common", intersection_size)
    )
    return joined.selectExpr(
        "one", "other", "common / (days + their_days - common) AS similarity"
    )
