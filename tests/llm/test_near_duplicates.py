"""Tests for near-duplicate clustering, validated against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from idlewatt.llm import frames, near_duplicates, queries
from idlewatt.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from idlewatt.llm.shingles import SimilarityConfig, find_tile_links
from tests.builders import collect_sorted
from tests.llm.corpus import (
    BLANK_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
    generate_words,
)


def get_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def cluster_by_brute_force(texts_by_id):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts_by_id.items()}
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


def generate_edge_case_texts():
    long_doc = generate_words(60_000, "long")
    base = generate_words(150, "base")
    passage = generate_words(80, "passage")
    unique_words = [f"w{n}" for n in range(700)]
    texts = [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        "one",
        "ONE",
        "one two",
        "É é",
        "é é",
        "a b",
        "a b",
        "a\x0b\x0cb",
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:50_000]),
        " ".join(long_doc[:30_000] + generate_words(30_000)),
    ]
    texts += [" ".join(unique_words[:size]) for size in (8, 7)] + ["x " * 9, "x " * 900]
    threshold_cases = [("p", 400), ("p", 300), ("q", 400), ("q", 299)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in threshold_cases
    ]
    texts += [
        " ".join(unique_words[start : start + 104]) for start in range(100, 500, 14)
    ]
    texts += [apply_random_edits(base, seed % 9, seed) for seed in range(150)] + [
        " ".join(base)
    ] * 60
    texts += [" ".join(passage + generate_words(size, size)) for size in range(5, 60)]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("small_limits", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, small_limits):
    if small_limits:
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = generate_edge_case_texts()
    groups_df = near_duplicate_groups(
        add_conflicting_columns(documents(spark, texts), "node", "values", "kept")
    )
    assert collect_sorted(groups_df) == collect_sorted(
        cluster_by_brute_force(dict(enumerate(texts)))
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = cluster_by_brute_force(dict(zip(sample["doc_id"], sample["text"])))
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == collect_sorted(
        expected
    )


def test_tiles_are_bounded_and_cover_each_probe_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    postings = spark.range(300).selectExpr(
        "7L AS list",
        "id AS node",
        "id AS component",
        "10L AS n_shingles",
        "id < 50 AS probes",
    )
    tiles = defaultdict(list)
    for row in near_duplicates._build_tiles(
        postings.selectExpr("*", "array(1L) AS earlier")
    ).collect():
        tiles[row.row, row.column].append(row)
    assert max(map(len, tiles.values())) < 70
    candidate_pairs = [
        pair
        for rows in tiles.values()
        for pair in {
            tuple(sorted((left.node, right.node)))
            for left in rows
            for right in rows
            if left.asks and right.answers and left != right
        }
    ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(300), 2) if pair[0] < 50
    ]


@pytest.mark.parametrize(
    ("earlier", "links"), [([[], []], 1), ([[1, 2], [3]], 1), ([[1, 2], [2, 3]], 0)]
)
def test_pair_is_compared_only_in_first_shared_posting_list(earlier, links):
    posting = {"list": 7, "values": [7, 8, 9], "asks": True, "answers": True}
    rows = [
        posting | {"component": n, "earlier": list_ids}
        for n, list_ids in enumerate([[2], *earlier])
    ]
    assert (
        find_tile_links(pa.Table.from_pylist(rows)[1:], SimilarityConfig()).num_rows
        == links
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(60)
    unrelated_text = generate_text(60, "other")
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (8, None),
        (9, unrelated_text),
    ]
    docs = add_conflicting_columns(table(spark, rows), "kept", "copies")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == collect_sorted(
        [(3, text), (None, text), (8, None), (9, unrelated_text)]
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "options", [{"width": 0}, {"percent": 101}, {"k": 0}, {"margin": 75}]
)
def test_rejects_invalid_similarity_config(options):
    with pytest.raises(ValueError):
        SimilarityConfig(**options)
