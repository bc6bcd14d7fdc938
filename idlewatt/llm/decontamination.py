"""Detect benchmark contamination, including items with changed numbers, names or units.

Items and documents are split into sliding token windows, both verbatim and as templates, and the
windows are joined on their hash. A bounded-size Bloom filter prunes nearly all corpus windows
before the join, with no false negatives. Template windows count only if their slots are filled
consistently: each value in the item must map to a single value in the document.

A slot-heavy template window would match any list of numbers, so it is excluded from that join. It
is compared in a second pass, at the offset where an anchor window aligned its item with a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    least,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from idlewatt.llm import arrays
from idlewatt.llm.frames import broadcast_if_small, prepare_workers, text_column
from idlewatt.llm.templates import SymbolSequences, SlotType, canonicalise
from idlewatt.parameters import check_count
from idlewatt.session import materialize

FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 28
_WINDOW_SCHEMA = (
    "id long, n_tokens long, n_symbols long, position long, width int, hash long, "
    "n_words long, tokens array<long>, slots array<long>"
)
_LEAK_KEY = ("doc_id", "item", "item_id", "n_tokens")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_coverage: float = 0.6,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``item_id``, ``matched_tokens`` and ``coverage`` (the count
    and fraction of the item's tokens in matching windows of ``width`` tokens), and
    ``reparameterised`` (at least one slot value differs). An item is reported if it reaches
    ``min_coverage`` or ``min_tokens``. Matching ignores case, punctuation and layout. A full name
    or multi-word number fills one slot, and counts as one matched token if it was changed.

    A window with at least half plain words aligns the item with the document, and all of the item's
    template windows are then compared at that offset. A template with no such window must match in
    full, and an item with no plain words only matches verbatim.

    Within an alignment, consistency is the number of distinct slot values on the side with fewer,
    divided by the number of distinct value pairs. It is 1 for a one-to-one mapping. Below
    ``min_consistency``, only verbatim window matches count.

    Items shorter than a window must match in full. Items under ``shortest_item`` tokens are skipped
    to avoid chance matches, and null or empty texts never match. Identical items are deduplicated,
    keeping the smallest id. Rows with the same id, including null, are evaluated together. Texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    check_count(width, "width")
    check_count(shortest_item, "shortest_item")
    prepare_workers(docs.sparkSession)
    windows = materialize(_item_windows(benchmark, width, shortest_item))
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_column().alias("text")
    )
    is_seed = col("anchor") | (size("slots") == 0)
    seeds = windows.filter(is_seed)
    slot_heavy = windows.filter(~is_seed)
    seed_alignments = materialize(
        _aggregate_alignments(
            _window_evidence(_sightings(texts, seeds).join(seeds, "hash"))
        )
    )
    alignments = _aggregate_alignments(
        seed_alignments.unionByName(
            _extend_alignments(seed_alignments, texts, slot_heavy)
        )
    )

    pairs = col("pairs")
    n_distinct = least(
        *(size(array_distinct(pairs[side])) for side in ("slots", "fillers"))
    )
    is_consistent = n_distinct >= min_consistency * size(pairs)
    is_template_match = is_consistent & (col("telling") | ~col("gaps"))
    has_changed_slot = exists(pairs, lambda pair: pair.slots != pair.fillers)
    token_positions = when(is_template_match, col("as_template")).otherwise(
        col("as_written")
    )
    matches = alignments.groupBy(*_LEAK_KEY).agg(
        size(_collect_distinct_elements(token_positions))
        .cast("long")
        .alias("matched_tokens"),
        bool_or(is_template_match & has_changed_slot).alias("reparameterised"),
    )
    coverage = col("matched_tokens") / col("n_tokens")
    return matches.filter(
        (coverage >= min_coverage) | (col("matched_tokens") >= min_tokens)
    ).select(
        "doc_id",
        "item_id",
        "matched_tokens",
        coverage.alias("coverage"),
        "reparameterised",
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Summarise the :func:`find_leaks` results for each row of ``docs``, joined on ``doc_id``.

    The output columns are ``doc_id``, ``contaminated``, ``n_items`` (the number of matched items),
    their maximum ``coverage``, and ``reparameterised``. Clean documents get false, 0, 0 and false.
    ``options`` are passed to :func:`find_leaks`.
    """
    leaks = find_leaks(docs, benchmark, **options)
    summary = leaks.groupBy(col("doc_id").alias("leaky")).agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    report = docs.select("doc_id").join(summary, expr("doc_id <=> leaky"), "left")
    return report.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "n_items",
        "coverage",
        "reparameterised",
    ).fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by :func:`find_leaks`, leaving the rest unchanged."""
    flagged_ids = materialize(
        find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(flagged_ids),
        docs["doc_id"].eqNullSafe(flagged_ids["doc_id"]),
        "anti",
    )


def _sightings(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return candidate matches for ``windows`` in ``texts``, with positions and slot values."""
    widths = [row.width for row in windows.select("width").distinct().collect()]
    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(windows))
    candidates = texts.mapInArrow(
        partial(_extract_windows, widths=widths, bloom=bloom), _WINDOW_SCHEMA
    )
    return candidates.selectExpr(
        "id AS doc_id", "position AS found_at", "hash", "slots AS fillers"
    )


def _extend_alignments(
    alignments: DataFrame, texts: DataFrame, slot_heavy: DataFrame
) -> DataFrame:
    """Return evidence for ``slot_heavy`` windows at the positions anchored alignments predict."""
    anchored = alignments.filter("anchor").select("doc_id", "item", "offset")
    expected = anchored.join(slot_heavy, "item").withColumn(
        "found_at", expr("offset + position")
    )
    candidate_ids = materialize(expected.select("doc_id").distinct())
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), expr("id <=> doc_id"), "semi"
    )
    observed = _sightings(candidate_texts, slot_heavy).toDF(
        "seen_in", "seen_at", "seen_hash", "fillers"
    )
    join_condition = expr(
        "doc_id <=> seen_in AND found_at = seen_at AND hash = seen_hash"
    )
    return _window_evidence(expected.join(observed, join_condition, "left"))


def _window_evidence(matches: DataFrame) -> DataFrame:
    """Return each window's contribution to its alignment. Null ``fillers`` means no match."""
    is_matched = col("fillers").isNotNull()
    tokens = col("tokens")
    return matches.select(
        *_LEAK_KEY,
        expr("found_at - position").alias("offset"),
        when(is_matched, tokens).alias("as_template"),
        when(size("slots") == 0, tokens).alias("as_written"),
        arrays_zip("slots", "fillers").alias("pairs"),
        "anchor",
        "telling",
        (~is_matched).alias("gaps"),
    )


def _aggregate_alignments(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy(*_LEAK_KEY, "offset").agg(
        *(
            _collect_distinct_elements(col(name)).alias(name)
            for name in ("as_template", "as_written", "pairs")
        ),
        *(bool_or(name).alias(name) for name in ("anchor", "telling", "gaps")),
    )


def _collect_distinct_elements(array_col: Column) -> Column:
    """Collect a group's distinct array elements. Here the item's length bounds the result size."""
    return array_distinct(flatten(collect_set(array_col)))


def _item_windows(benchmark: DataFrame, width: int, shortest_item: int) -> DataFrame:
    """Return the windows of each distinct benchmark item, keyed by its text hash ``item``.

    ``telling`` flags windows with at least half plain words. ``anchor`` flags those windows, plus
    the item's template window with the most plain words, provided it has at least one.
    """
    items = benchmark.groupBy(text_column().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.withColumn("id", xxhash64("text"))
    widths = range(min(shortest_item, width), width + 1)
    windows = items.select("id", "text").mapInArrow(
        partial(_extract_windows, widths=widths), _WINDOW_SCHEMA
    )
    widest_windows = windows.filter(col("width") == least("n_symbols", lit(width)))
    n_words = col("n_words")
    has_slots = size("slots") > 0
    rank_spec = Window.partitionBy("id").orderBy(
        has_slots.desc(), n_words.desc(), "position"
    )
    has_most_words = (row_number().over(rank_spec) == 1) & has_slots & (n_words > 0)
    is_selective = 2 * n_words >= col("width")
    flagged = widest_windows.withColumns(
        {"telling": is_selective, "anchor": is_selective | has_most_words}
    )
    return flagged.join(items.drop("text"), "id").withColumnRenamed("id", "item")


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter by setting one bit for each 32-bit half of every window hash.

    Saturation only lets more false positives through to the join.
    """
    n_bits = min(
        1 << (FILTER_BITS_PER_WINDOW * (windows.count() + 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    hash_halves = windows.selectExpr(
        "explode(array(hash, shiftright(hash, 32))) AS half"
    )
    bitmasks = hash_halves.groupBy(
        expr(f"shiftright(half & {n_bits - 1}, 6)").alias("word")
    ).agg(expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
    bitmask_table = bitmasks.toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[bitmask_table["word"].to_numpy()] = bitmask_table["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""

    def is_set(hash_half: np.ndarray) -> np.ndarray:
        return (
            bloom[(hash_half >> 6) & (len(bloom) - 1)] >> (hash_half & 63) & 1
        ).astype(bool)

    indices = np.flatnonzero(is_set(hashes))
    return indices[is_set(hashes[indices] >> 32)]


def _extract_windows(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    bloom: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_slices(batch["text"]):
            ids = batch["id"][chunk]
            tokens = canonicalise(batch["text"][chunk])
            token_metadata = np.cumsum(~tokens.continues), tokens.slots == SlotType.NONE
            for sequences, min_slots in (
                (tokens.as_written(), 0),
                (tokens.as_template(), 1),
            ):
                for width in widths:
                    hashes = arrays.window_hashes(sequences.symbols, width).view(
                        np.int64
                    )
                    indices = (
                        _probe_bloom_filter(hashes, bloom.value)
                        if bloom
                        else np.arange(len(hashes))
                    )
                    yield _build_window_batch(
                        ids,
                        sequences,
                        indices,
                        hashes[indices],
                        width,
                        min_slots,
                        *token_metadata,
                    )


def _build_window_batch(
    ids: pa.Array,
    sequences: SymbolSequences,
    window_starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
    min_slots: int,
    template_pos: np.ndarray,
    is_word: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of the windows that fit within one text and have at least ``min_slots`` slots.

    ``template_pos`` maps each token to its template position, and ``is_word`` flags plain words.
    Output positions refer to the template so that verbatim and template windows agree on the
    alignment offset.
    """
    text_idx = np.searchsorted(sequences.bounds, window_starts, "right") - 1
    start = sequences.bounds[text_idx]
    end = sequences.bounds[text_idx + 1]
    symbol_idx = window_starts[:, None] + np.arange(width)
    tokens = sequences.edges[symbol_idx] - sequences.edges[start, None]
    is_slot = sequences.is_slot[symbol_idx]
    n_slots = is_slot.sum(axis=1)
    slot_values = sequences.values[symbol_idx[is_slot]].view(np.int64)
    columns = {
        "id": ids.take(text_idx),
        "n_tokens": sequences.edges[end] - sequences.edges[start],
        "n_symbols": end - start,
        "position": template_pos[sequences.edges[window_starts]]
        - template_pos[sequences.edges[start]],
        "width": np.full(len(window_starts), width, np.int32),
        "hash": hashes,
        "n_words": is_word[sequences.edges[symbol_idx]].sum(axis=1),
        "tokens": pa.ListArray.from_arrays(
            np.arange(len(window_starts) + 1) * width, tokens.ravel()
        ),
        "slots": pa.ListArray.from_arrays(
            arrays.lengths_to_bounds(n_slots), slot_values
        ),
    }
    return pa.record_batch(columns).filter(
        (n_slots >= min_slots) & (window_starts + width <= end)
    )
