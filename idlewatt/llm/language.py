"""Language identification for monolingual and multilingual texts.

Each language has a character n-gram model of its words, and each document is modelled as a mixture
of a few languages. Expectation-maximisation estimates the mixture weights, and a language is added
only if it improves the log-likelihood by more than a penalty (following Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from idlewatt.llm.arrays import (
    Words,
    code_points,
    segment_ids,
    iter_slices,
    split_words,
    window_hashes,
)
from idlewatt.llm.frames import annotate, prepare_workers, text_column, temp_column_name

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
# N-grams are hashed into buckets, so a model takes 1 MB per language regardless of corpus size.
NUM_BUCKETS = 1 << 18
MAX_LANGUAGES = 256
# Interpolation weight of the cross-language mean in each language's n-gram probabilities.
SMOOTHING = 0.01
# Cap on a single word's evidence against a language, in nats, since it may be a name or a typo.
MAX_EVIDENCE = 8.0
EM_STEPS = 200
EM_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram models for a set of languages.

    ``log_probability[language, bucket]`` is 0 for n-grams not seen in any language during training.
    """

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a language model from the n-gram counts of ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored; duplicate rows are counted separately. If
    no rows remain, the model is empty. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct languages.
    """
    labelled = docs.select(col("lang").cast("string"), text_column().alias("text"))
    labelled = labelled.filter("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    prepare_workers(docs.sparkSession)
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages, language_ids = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), NUM_BUCKETS), np.float32)
    if not len(languages):
        return LanguageModel((), np.zeros(0), counts)
    counts[language_ids, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    n_ngrams = counts.sum(axis=1)
    counts /= n_ngrams[:, None]
    smoothed = (1 - SMOOTHING) * counts + SMOOTHING * counts.mean(axis=0)
    log_probability = np.log(smoothed, out=np.zeros_like(smoothed), where=smoothed > 0)
    return LanguageModel(
        tuple(languages), np.log(n_ngrams / n_ngrams.sum()), log_probability
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to each row, using only its full ``text``.

    ``languages`` lists each detected ``lang`` with its ``share`` of the words, in descending order
    of share with ties broken by name. ``lang_pred`` is the first of these. Each additional language
    must improve the log-likelihood by more than ``penalty * log(1 + words)``.

    ``score`` ranges from 0 to 1. It is the share of ``lang_pred`` for multilingual text, or its
    posterior probability otherwise, multiplied by the fraction of words whose n-grams are mostly
    known to the model. Text in an unknown script therefore scores near 0.

    The result is ``und``, 0 and an empty list if the text is null or has no letters, or if the
    model is empty. Duplicate rows are preserved, other columns may be null, existing columns with
    the output names are replaced, and empty input returns no rows.
    """
    if penalty < 0:
        raise ValueError(f"penalty must not be negative, not {penalty!r}")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return annotate(
        docs, schema, lambda texts: _identify_batch(texts, model_bc.value, penalty)
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` in a known language.

    Texts with no letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_column().rlike(r"\p{L}"))
    row_col = temp_column_name()
    predictions = identify_languages(
        docs.select(struct("*").alias(row_col), "text"), model
    )
    is_known_language = (size("languages") > 0) & (col("score") >= min_score)
    return predictions.filter(is_known_language).select(f"{row_col}.*")


def infer_mixture(
    likelihood: np.ndarray, counts: np.ndarray, first: int, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select languages, starting from ``first``, and return their indices and shares.

    Selection stops when no language improves the penalised log-likelihood.
    ``likelihood[word, language]`` covers a text's distinct words, and ``counts`` holds their
    frequencies.
    """
    n_words = counts.sum()
    min_gain = penalty * np.log1p(n_words)
    selected, shares = [first], np.ones(1)
    while True:
        mixture_likelihood = likelihood[:, selected] @ shares
        # The log-likelihood is concave, so its gradient bounds the gain from adding a language.
        gain_bound = n_words * np.log(
            (counts / mixture_likelihood) @ likelihood / n_words
        )
        gain_bound[selected] = -np.inf
        best = None
        threshold = counts @ np.log(mixture_likelihood) + min_gain
        for language in np.flatnonzero(gain_bound > min_gain).tolist():
            candidate = [*selected, language]
            candidate_shares, log_likelihood = _expectation_maximisation(
                likelihood[:, candidate], counts
            )
            if log_likelihood > threshold:
                best = (candidate, candidate_shares)
                threshold = log_likelihood
        if best is None:
            return selected, shares
        selected, shares = best


def _expectation_maximisation(
    likelihood: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    word_weights = counts / counts.sum()
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(EM_STEPS):
        prev_shares = shares
        shares = shares * ((word_weights / (likelihood @ shares)) @ likelihood)
        if np.abs(shares - prev_shares).max() < EM_TOLERANCE:
            break
    return shares, counts @ np.log(likelihood @ shares)


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> dict:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if model.languages:
        words = _normalise_words(texts)
        log_likelihood, is_known = _word_log_likelihoods(words.distinct, model)
        is_non_empty = pc.binary_length(words.distinct).to_numpy() > 0
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            codes = words.codes[start:end]
            codes, counts = np.unique(codes[is_non_empty[codes]], return_counts=True)
            if has_letters[row] and len(codes):
                counts = counts.astype(float)
                confidence, mixture = _classify_text(
                    log_likelihood[codes], counts, model, penalty
                )
                score = confidence * (counts @ is_known[codes]) / counts.sum()
                predictions[row] = (mixture[0][0], min(score, 1.0), mixture)
    column_names = ("lang_pred", "score", "languages")
    return {
        name: [pred[i] for pred in predictions] for i, name in enumerate(column_names)
    }


def _classify_text(
    log_likelihood: np.ndarray, counts: np.ndarray, model: LanguageModel, penalty: float
) -> tuple[float, list[tuple[str, float]]]:
    log_joint = counts @ log_likelihood + model.log_prior
    selected, shares = infer_mixture(
        np.exp(log_likelihood), counts, int(log_joint.argmax()), penalty
    )
    names = [model.languages[language] for language in selected]
    mixture = sorted(zip(names, shares.tolist()), key=lambda pair: (-pair[1], pair[0]))
    posterior = 1 / np.exp(log_joint - log_joint.max()).sum()
    return (posterior if len(selected) == 1 else mixture[0][1]), mixture


def _word_log_likelihoods(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word log-likelihoods and a mask of words with at least half their n-grams known.

    Log-likelihoods are relative to each word's maximum and clipped at ``-MAX_EVIDENCE``.
    """
    word_ids, buckets = _hash_ngrams(words)
    sums = [
        np.bincount(word_ids, table[buckets], len(words))
        for table in model.log_probability
    ]
    # Each character appears in n-grams of every order, so average over orders instead of summing.
    log_likelihood = np.stack(sums, axis=1) / len(NGRAM_ORDERS)
    log_likelihood = np.maximum(
        log_likelihood - log_likelihood.max(axis=1, keepdims=True), -MAX_EVIDENCE
    )
    known_votes = np.where(model.log_probability[0] < 0, 1.0, -1.0)[buckets]
    return log_likelihood, np.bincount(word_ids, known_votes, len(words)) >= 0


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts):
                words = _normalise_words(texts[chunk])
                word_ids, buckets = _hash_ngrams(words.distinct)
                word_counts = np.bincount(words.codes).astype(float)
                counts[language.as_py()] += np.bincount(
                    buckets, word_counts[word_ids], NUM_BUCKETS
                )
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            totals[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "n"])


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping only letters and combining marks."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\p{L}\p{M}]+", ""
    )
    deduplicated = Words.of(normalised, words.bounds)
    return deduplicated._replace(codes=deduplicated.codes[words.codes])


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and hash bucket, padding words with a space on both sides."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    padded = pc.binary_join_element_wise(space, words, space, separator)
    chars, bounds = code_points(pc.if_else(pc.equal(words, ""), words, padded))
    char_word_ids = segment_ids(bounds)
    word_ids, buckets = [], []
    for order in NGRAM_ORDERS:
        hashes = window_hashes(chars, order)
        start_word_ids = char_word_ids[: len(hashes)]
        within_word = start_word_ids == char_word_ids[order - 1 :]
        word_ids.append(start_word_ids[within_word])
        buckets.append(hashes[within_word].view(np.int64) & (NUM_BUCKETS - 1))
    return np.concatenate(word_ids), np.concatenate(buckets)
