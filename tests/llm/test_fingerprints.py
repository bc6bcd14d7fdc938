"""Tests for I-Match fingerprints, validated against their underlying term sets."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import arrays_overlap, col

from idlewatt.llm import frames
from idlewatt.llm.fingerprints import (
    build_lexicon,
    duplicate_keys,
    fingerprint_texts,
    likeness,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    add_conflicting_columns,
    documents,
    collect_sorted_by_doc_id,
    get_executed_plan,
    generate_text,
    table,
    generate_words,
)

CORPUS = [f"the {generate_text(120, n)} only{n}" for n in range(150)]
DOCUMENT_FREQUENCIES = Counter(term for text in CORPUS for term in set(text.split()))
MID_IDF_TERMS = {
    term
    for term, n in DOCUMENT_FREQUENCIES.items()
    if 0.2 <= math.log(150 / n, 150) <= 0.85
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        add_conflicting_columns(documents(spark, CORPUS), "term", "documents")
    )


def compute_fingerprints(spark, lexicon, texts, **options):
    result = fingerprint_texts(documents(spark, texts), lexicon, **options)
    return [row.fingerprint for row in collect_sorted_by_doc_id(result)]


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left, right = col("one"), col("other")
    is_duplicate = arrays_overlap(duplicate_keys(left), duplicate_keys(right))
    return pairs_df.select(
        likeness(left, right).alias("likeness"), is_duplicate.alias("same")
    ).collect()


def test_lexicon_contains_mid_idf_terms_of_corpus(lexicon):
    assert MID_IDF_TERMS and not {"the", "only1"} & MID_IDF_TERMS
    assert sorted(row.documents for row in lexicon.collect()) == sorted(
        map(DOCUMENT_FREQUENCIES.get, MID_IDF_TERMS)
    )


@pytest.mark.parametrize("broadcast_limit", [0, frames.MAX_BROADCAST_ROWS])
def test_fingerprints_match_iff_mid_idf_terms_match(
    spark, lexicon, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_limit)
    reordered = [
        ", ".join(reversed(text.upper().split())) + " unseen" for text in CORPUS[:20]
    ]
    texts = [
        *CORPUS,
        *reordered,
        *(f"{CORPUS[0]} {term}" for term in sorted(MID_IDF_TERMS)[:20]),
    ]
    texts.append("the " * 100_000 + CORPUS[1])
    term_sets = [
        frozenset(re.findall(r"\w+", text.lower())) & MID_IDF_TERMS for text in texts
    ]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    assert (
        len(set(zip(term_sets, fingerprints)))
        == len(set(term_sets))
        == len(set(fingerprints))
        < len(texts) - 20
    )


def test_random_subsets_detect_near_duplicates_missed_by_full_lexicon(spark, lexicon):
    extended = [
        f"{text} {sorted(MID_IDF_TERMS - set(text.split()))[n]}"
        for n, text in enumerate(CORPUS)
    ]
    fingerprints = compute_fingerprints(spark, lexicon, CORPUS + extended)
    assert all(
        left.split()[0] != right.split()[0]
        for left, right in zip(fingerprints, fingerprints[150:])
    )
    assert (
        mean(
            row.same
            for row in compare_pairs(spark, zip(fingerprints, fingerprints[150:]))
        )
        > 0.55
    )
    assert not any(
        row.same for row in compare_pairs(spark, zip(fingerprints, fingerprints[1:150]))
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    retained_counts = (120, 108, 60, 0)
    texts = [
        " ".join(generate_words(k, n) + generate_words(120 - k, n + 50))
        for k in retained_counts
        for n in range(40)
    ]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    similarities = [
        row.likeness
        for row in compare_pairs(spark, zip(fingerprints[:40] * 4, fingerprints))
    ]
    identical, lightly_edited, half_replaced, unrelated = (
        mean(similarities[start : start + 40]) for start in range(0, 160, 40)
    )
    assert (
        identical == 1 and lightly_edited > 0.6 > half_replaced > 0.15 > unrelated >= 0
    )


def test_different_seed_changes_fingerprints(spark, lexicon):
    assert compute_fingerprints(spark, lexicon, CORPUS[:1]) != compute_fingerprints(
        spark, lexicon, CORPUS[:1], seed=1
    )


def test_handles_edge_case_rows(spark, lexicon):
    rows = [
        *enumerate([*BLANK_TEXTS, "rare", "rarer", CORPUS[0]]),
        (5, CORPUS[0]),
        (None, CORPUS[0]),
    ]
    result = fingerprint_texts(
        add_conflicting_columns(table(spark, rows), "fingerprint", "term"), lexicon
    )
    assert not re.search("Python|Arrow(?!Batch)", get_executed_plan(result))
    fingerprints = [row.fingerprint for row in collect_sorted_by_doc_id(result)]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
    ]
    pairs = [
        (fingerprints[0], fingerprints[1]),
        (fingerprints[3], fingerprints[4]),
        (fingerprints[5], None),
    ]
    assert [row.likeness for row in compare_pairs(spark, pairs)] == [1, 0, None]


def test_handles_empty_input_and_rejects_invalid_idf_band(spark):
    empty_df = documents(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="band"):
        build_lexicon(empty_df, (0.8, 0.2))
