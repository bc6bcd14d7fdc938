"""Near-duplicate detection with bottom-k MinHash sketches.

All shingles are hashed with one function, and a document's sketch is its k smallest hashes.

1. Collapse documents with identical shingle sets into one node.
2. Build an inverted index on each node's rarest sketch values (prefix filtering). Any two sketches
   with sufficient overlap are guaranteed to share a posting list, and boilerplate is excluded.
3. Compare every member of a posting list with the list's hub. This resolves a group of
   near-duplicates with one comparison per member.
4. Where the other members still span several components, compare across components in tiles of
   bounded size. Lists are never truncated, and a pair is compared only in its first shared list.

Each comparison estimates the similarity from the sketch of the union, then verifies it on the full
sets. Texts are scanned twice, and only sketches, ids and candidates' shingle sets are shuffled.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from idlewatt.llm.frames import annotate, broadcast_if_small
from idlewatt.llm.shingles import SimilarityConfig, describe_sets, find_tile_links
from idlewatt.operators.components import find_connected_components
from idlewatt.operators.joins import join_aggregate
from idlewatt.session import materialize

# A tile pairs two blocks of a posting list. On average a block stays within both of these limits.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    yields one shingle. Documents are linked according to ``config``. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. Shingles are
    compared by 64-bit hash.

    Null, empty and blank texts have no shingles and are never linked. Rows are deduplicated by id,
    keeping the text with the most shingles. Rows with a null id are dropped and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sketches = materialize(_with_shingles(docs, config, config.k))
    postings = materialize(
        _with_hubs(_build_postings(_distinct_sketches(sketches), config))
    )
    shingle_sets = _candidate_shingle_sets(docs, postings, config)

    hub_links = materialize(
        _find_links(_merge_lists_by_hub(postings), shingle_sets, config)
    )
    unresolved = materialize(_unresolved_lists(postings, hub_links))
    shingle_sets = shingle_sets.join(
        broadcast_if_small(unresolved.select("node")), "node", "semi"
    )
    links = hub_links.drop("list").union(
        _find_links(
            _prune_candidates(unresolved, shingle_sets, config), shingle_sets, config
        ).drop("list")
    )
    edges = links.selectExpr("greatest(component, other)", "least(component, other)")
    components = find_connected_components(edges.toDF("node", "smaller"))

    component_id = coalesce("smaller", "node")
    return join_aggregate(_assign_nodes(sketches), components, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group, with all columns of ``docs``.

    Rows sharing a kept id are deduplicated. Rows with a null id are ungrouped and all preserved.
    """
    id_counts = docs.groupBy("doc_id").agg(count("*").alias("copies"))
    groups = near_duplicate_groups(docs, config).join(id_counts, "doc_id")
    duplicates = materialize(
        groups.filter("NOT kept OR copies > 1").select("doc_id", "kept")
    )
    result = docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return result
    repeated_rows = docs.join(
        broadcast_if_small(repeated_ids),
        docs["doc_id"] == repeated_ids["doc_id"],
        "semi",
    )
    return result.union(repeated_rows.dropDuplicates(["doc_id"]))


def _with_shingles(
    docs: DataFrame, config: SimilarityConfig, retained: int | None
) -> DataFrame:
    compute_shingles = partial(describe_sets, width=config.width, retained=retained)
    schema = "n_shingles long, digest binary, values array<long>"
    return annotate(docs, schema, compute_shingles).drop("text")


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    """Keep the row with the most shingles for each ``doc_id``."""
    largest_set = F.max(struct(*sketches.drop("doc_id").columns)).alias("set")
    return sketches.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")


def _distinct_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, keyed by its smallest ``doc_id``."""
    representative = F.min(
        struct(col("doc_id").alias("node"), "n_shingles", "values")
    ).alias("first")
    return (
        _deduplicate_by_id(sketches)
        .groupBy("digest")
        .agg(representative)
        .select("first.*")
    )


def _assign_nodes(sketches: DataFrame) -> DataFrame:
    """Map each document to its representative ``node``, or to itself if it has no shingles."""
    documents = _deduplicate_by_id(sketches.drop("values"))
    nodes = documents.groupBy("digest").agg(F.min("doc_id").alias("node"))
    node = expr("if(n_shingles = 0, doc_id, node)")
    return join_aggregate(documents, nodes, ["digest"]).withColumn("node", node)


def _build_postings(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the inverted index: ``list`` (sketch value), ``node``, ``n_shingles``, ``centrality``.

    A pair passes the estimate only if it shares at least ``min_overlap`` sketch values. The rarest
    of these cannot be among either sketch's ``min_overlap - 1`` most frequent values, so those
    need not be indexed.
    """
    postings = nodes.selectExpr("node", "n_shingles", "explode(values) AS list")
    doc_frequencies = (
        postings.groupBy("list").agg(count("*").alias("holders")).filter("holders > 1")
    )
    shared_values = (
        join_aggregate(postings, doc_frequencies, ["list"])
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_set(struct("holders", "list")))["list"].alias("lists"),
            avg(log("holders")).cast("int").alias("renown"),
        )
    )
    sketch_size = least("n_shingles", lit(config.k))
    min_overlap = ceil(sketch_size * config.least_estimate / 100).cast("int")
    prefix = F.slice("lists", 1, greatest(size("lists") - min_overlap + 1, lit(0)))
    centrality = col("renown") + size("lists") / sketch_size
    return shared_values.select(
        explode(prefix).alias("list"),
        "node",
        "n_shingles",
        centrality.alias("centrality"),
    )


def _with_hubs(postings: DataFrame) -> DataFrame:
    """Drop singleton posting lists and add each list's ``hub``, its highest-centrality member."""
    hubs = postings.groupBy("list").agg(
        F.max(struct("centrality", "node")).alias("hub"), count("*").alias("length")
    )
    return join_aggregate(postings, hubs.filter("length > 1").drop("length"), ["list"])


def _merge_lists_by_hub(postings: DataFrame) -> DataFrame:
    """Merge posting lists that share a hub, setting ``probes`` only for the hub itself."""
    hub_postings = postings.selectExpr(
        "hub AS list",
        "node",
        "node AS component",
        "n_shingles",
        "node = hub.node AS probes",
    )
    return hub_postings.distinct().withColumn("earlier", array().cast("array<long>"))


def _candidate_shingle_sets(
    docs: DataFrame, postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the full shingle set (``values``) of each ``node`` that shares a posting list."""
    candidate_ids = broadcast_if_small(postings.selectExpr("node AS doc_id").distinct())
    shingle_sets = materialize(
        _with_shingles(docs.join(candidate_ids, "doc_id", "semi"), config, None)
    )
    return _deduplicate_by_id(shingle_sets).selectExpr("doc_id AS node", "values")


def _unresolved_lists(postings: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Return the posting lists, excluding their hubs, that still span several components.

    A member's provisional ``component`` is the most central hub it is linked to. Members outside a
    list's largest component are marked as ``probes``. Lists with the same members are deduplicated.
    """
    hubs = hub_links.groupBy(col("other").alias("node")).agg(
        F.max("list")["node"].alias("leader")
    )
    non_hubs = postings.filter("node != hub.node").join(
        broadcast_if_small(hubs), "node", "left"
    )
    members = non_hubs.selectExpr(
        "list", "node", "coalesce(leader, node) AS component", "n_shingles"
    )
    component_stats = members.groupBy("list", "component").agg(
        count("*").alias("length"),
        bit_xor(xxhash64("node")).alias("roster"),
        F.min("n_shingles").alias("shortest"),
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max(struct("length", "component"))["component"].alias("largest"),
        bit_xor("roster").alias("roster"),
        F.min("shortest").alias("shortest"),
        count("*").alias("components"),
    )
    by_fingerprint = list_stats.filter("components > 1").groupBy(
        "largest", "roster", "shortest"
    )
    return join_aggregate(
        members, by_fingerprint.agg(F.min("list").alias("list")), ["list"]
    ).selectExpr(*members.columns, "shortest", "component != largest AS probes")


def _prune_candidates(
    unresolved: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of unresolved lists that cannot reach the similarity threshold.

    Shingles unique to one node in ``shingle_sets`` cannot be in any intersection. A member is
    dropped from a list if it has too few other shingles to match even the list's shortest member.
    This bound is exact, and it removes documents that merely share a long passage with many others.

    ``earlier`` holds the lower-keyed lists that a member remains in, always fewer than k.
    """
    unique_counts = (
        shingle_sets.select("node", explode("values").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    max_intersection = col("n_shingles") - coalesce("private", lit(0))
    min_union = (
        col("n_shingles") + greatest("shortest", max_intersection) - max_intersection
    )
    members = unresolved.join(unique_counts, "node", "left")
    candidates = members.filter(100 * max_intersection >= config.percent * min_union)
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("list")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        candidates.withColumn("earlier", collect_list("list").over(preceding_window))
    )


def _find_links(
    postings: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each list's probes with all members and return (``component``, ``other``) links."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, config)

    tiles = _build_tiles(postings).join(shingle_sets, "node")
    schema = tiles.selectExpr("list", "component", "component AS other").schema
    return tiles.groupBy("list", "row", "column").applyInArrow(compare_tile, schema)


def _build_tiles(postings: DataFrame) -> DataFrame:
    """Hash lists into blocks, probes first, and pair each probe block with itself and later ones."""
    is_probe = col("probes")
    load = least(col("n_shingles") / BLOCK_SHINGLES + 1 / BLOCK_DOCUMENTS, lit(1.0))
    load = load.cast("decimal(12,9)")
    block_counts = postings.groupBy("list").agg(
        ceil(F.sum(when(is_probe, load).otherwise(0))).cast("long").alias("probing"),
        ceil(F.sum(when(~is_probe, load).otherwise(0))).cast("long").alias("resting"),
        count("*").alias("length"),
    )
    n_probe_blocks = col("probing")
    n_other_blocks = col("resting")
    node_hash = xxhash64("node")
    block_id = when(is_probe, pmod(node_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(node_hash, n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks) - 1,
    )
    replicated = join_aggregate(
        postings, block_counts.filter("probing > 0 AND length > 1"), ["list"]
    ).select("*", block_id.alias("own"), explode(paired_blocks).alias("partner"))
    return replicated.selectExpr(
        "list",
        "least(own, partner) AS row",
        "greatest(own, partner) AS column",
        "node",
        "component",
        "earlier",
        "own <= partner AS asks",
        "own >= partner AS answers",
    )
