"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is scored from its own surface features and those of the previous and next lines. A
document's score is the mean probability that a line is good, weighted by line length.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from idlewatt.llm import arrays
from idlewatt.llm.arrays import CharClass
from idlewatt.llm.crf import LinearChainCRF, fit_field
from idlewatt.llm.frames import MAX_BROADCAST_ROWS, annotate
from idlewatt.parameters import check_count
from idlewatt.session import materialize

FEATURES = (
    "log_length",
    "log_word_length",
    "upper_share",
    "digit_share",
    "pause_share",
    "symbol_share",
    "stutter_share",
    "distinct_word_share",
    "starts_upper",
    "ends_with_pause",
    "repeated_line",
)
# Labels are document-level, so no document contains a label change. Each training chain
# concatenates this many documents so the CRF learns transitions between good and bad lines.
DOCUMENTS_PER_CHAIN = 4


class Lines(NamedTuple):
    """Features and lengths of a batch's non-blank lines. Text ``i`` starts at line ``bounds[i]``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100,
    ridge: float = 0.05,
) -> LinearChainCRF:
    """Fit a CRF on ``labels`` (``doc_id``, ``quality`` 0 or 1). Lines inherit their document's label.

    Training samples the ``max_documents`` labelled ids with the smallest hashes, each with all of
    its lines. Documents are added in hash order up to a total budget of ``max_documents * max_lines``
    lines, skipping any that exceed the remaining budget. Null, invalid and conflicting labels are
    ignored, as are documents with no lines. Rows are deduplicated by id. If no training data
    remains, the model assigns every line a probability of 0.5.
    """
    check_count(max_documents, "max_documents", MAX_BROADCAST_ROWS)
    check_count(max_lines, "max_lines")
    if ridge <= 0:
        raise ValueError(f"ridge must be above 0, not {ridge!r}")
    valid_labels = (
        labels.select("doc_id", col("quality").try_cast("int").alias("quality"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    doc_hash = xxhash64("doc_id")
    sampled_labels = valid_labels.orderBy(doc_hash).limit(max_documents)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = annotate(sampled_docs, "lines array<float>", _line_feature_columns)
    examples = features_df.groupBy(doc_hash.alias("lot"), "label").agg(
        F.max("lines").alias("lines")
    )
    examples = _limit_to_line_budget(materialize(examples), max_documents * max_lines)
    examples = examples.toArrow().sort_by("lot")

    features = pc.list_flatten(examples["lines"]).to_numpy().reshape(-1, len(FEATURES))
    bounds = arrays.lengths_to_bounds(
        pc.list_value_length(examples["lines"]).to_numpy() // len(FEATURES)
    )
    starts = _chain_start_mask(bounds[::DOCUMENTS_PER_CHAIN], len(features))
    line_labels = examples["label"].to_numpy()[arrays.segment_ids(bounds)]
    return fit_field(
        _with_neighbour_features(features, starts), starts, line_labels, ridge
    )


def score_quality(docs: DataFrame, field: LinearChainCRF) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_lines`` and ``line_scores`` columns, computed from ``text`` alone.

    ``line_scores`` holds the probability that each non-blank line is good, with no limit on line
    count. Null, empty and blank texts have no lines and score 0. Duplicate rows are preserved,
    other columns may be null, and existing output columns are overwritten. Empty input returns an
    empty DataFrame.
    """
    schema = "score double, n_lines long, line_scores array<float>"
    return annotate(docs, schema, partial(_score_batch, field=field))


def extract_line_features(texts: pa.Array) -> Lines:
    """Compute ``FEATURES`` for every non-blank line."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(split_texts.values)
    non_blank = pc.binary_length(lines).to_numpy() > 0
    bounds = arrays.lengths_to_bounds(non_blank)[split_texts.offsets.to_numpy()]
    lines = lines.filter(non_blank)

    code_points, char_bounds = arrays.code_points(lines)
    char_classes = arrays.character_kinds()[code_points]
    lengths = np.diff(char_bounds)
    flat_indices = arrays.segment_ids(char_bounds) * len(CharClass) + char_classes
    class_counts = np.bincount(
        flat_indices, minlength=len(lines) * len(CharClass)
    ).reshape(-1, len(CharClass))
    class_ratios = class_counts / lengths[:, None]

    words = arrays.split_words(lines)
    n_words = np.diff(words.bounds)
    word_keys = arrays.segment_ids(words.bounds) << 32 | words.codes
    adjacent_repeats = word_keys[1:][word_keys[1:] == word_keys[:-1]]
    distinct_words = arrays.sorted_distinct(word_keys)
    line_keys = (
        arrays.segment_ids(bounds) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    columns = {
        "log_length": np.log(lengths) / 5,
        "log_word_length": np.log(lengths / n_words) / 2,
        "upper_share": class_ratios[:, CharClass.UPPER],
        "digit_share": class_ratios[:, CharClass.DIGIT],
        "pause_share": class_ratios[:, CharClass.PAUSE],
        "symbol_share": class_ratios[:, CharClass.SYMBOL],
        "stutter_share": np.bincount(adjacent_repeats >> 32, minlength=len(lines))
        / n_words,
        "distinct_word_share": np.bincount(distinct_words >> 32, minlength=len(lines))
        / n_words,
        "starts_upper": char_classes[char_bounds[:-1]] == CharClass.UPPER,
        "ends_with_pause": char_classes[char_bounds[1:] - 1] == CharClass.PAUSE,
        "repeated_line": line_counts[inverse] > 1,
    }
    return Lines(
        np.stack([columns[name] for name in FEATURES], axis=1), lengths, bounds
    )


def _score_batch(texts: pa.Array, field: LinearChainCRF) -> dict:
    features, lengths, bounds = extract_line_features(texts)
    starts = _chain_start_mask(bounds, len(lengths))
    doc_index = arrays.segment_ids(bounds)
    line_scores = field.marginals(_with_neighbour_features(features, starts), starts)
    n_chars = np.maximum(np.bincount(doc_index, lengths, len(texts)), 1)
    return {
        "score": np.minimum(
            np.bincount(doc_index, line_scores * lengths, len(texts)) / n_chars, 1.0
        ),
        "n_lines": np.diff(bounds),
        "line_scores": pa.ListArray.from_arrays(bounds, line_scores.astype(np.float32)),
    }


def _line_feature_columns(texts: pa.Array) -> dict:
    features, _, bounds = extract_line_features(texts)
    values = features.astype(np.float32).ravel()
    return {"lines": pa.ListArray.from_arrays(bounds * len(FEATURES), values)}


def _limit_to_line_budget(examples: DataFrame, budget: int) -> DataFrame:
    """Greedily keep whole documents, in hash order, up to a total of ``budget`` lines."""
    skipped_hashes = []
    for doc_hash, n_values in sorted(examples.select("lot", size("lines")).collect()):
        if (n_lines := n_values // len(FEATURES)) <= budget:
            budget -= n_lines
        else:
            skipped_hashes.append(doc_hash)
    if not skipped_hashes:
        return examples
    skipped_df = examples.sparkSession.createDataFrame(
        pa.table({"lot": skipped_hashes})
    )
    return examples.join(broadcast(skipped_df), "lot", "anti")


def _chain_start_mask(start_indices: np.ndarray, count: int) -> np.ndarray:
    starts = np.zeros(count, bool)
    starts[start_indices[start_indices < count]] = True
    return starts


def _with_neighbour_features(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Add a bias term and the adjacent lines' features, repeating a line's own at chain boundaries."""
    index = np.arange(len(features))
    prev_index = index - ~starts
    next_index = index + ~np.roll(starts, -1)
    return np.hstack(
        [
            np.ones((len(features), 1)),
            features,
            features[prev_index],
            features[next_index],
        ]
    )
