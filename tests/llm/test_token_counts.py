"""Test token counts against brute-force segmentation and an independent unigram tokenizer."""

import random
import re
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from idlewatt.llm import queries
from idlewatt.llm.token_counts import UnigramCounter, count_tokens, load_pieces
from idlewatt.llm.tokenizing import read_tokenizer
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    collect_sorted_by_doc_id,
    table,
)

PIECES = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -3.0, "xyz": -1.0}


def enumerate_segmentations(word, pieces):
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            for score, count in enumerate_segmentations(word[end:], pieces):
                yield score + pieces[word[:end]], count + 1


def test_finds_optimal_segmentation_and_computes_each_prefix_once():
    rng = random.Random(4)
    all_words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abc", repeat=size)
    ]
    pieces = {
        piece: -rng.uniform(1, 5)
        for piece in [*"abc", *rng.sample(all_words[:120], 40)]
    }
    words = sorted(rng.sample(all_words, 400))
    counter = UnigramCounter(pieces)
    results = list(counter.terminals(words))
    assert results == [
        pytest.approx(max(enumerate_segmentations(word, pieces))) for word in words
    ]
    assert counter.nodes == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
    assert list(counter.terminals(words[::-1])) == results[::-1]


def test_handles_edge_case_rows(spark):
    cases = {
        None: (0, 0, 0),
        "": (0, 0, 0),
        "ab": (1, 2, -3),
        "a  b": (3, 5, -5),
        "a\nb": (2, 4, -16),
        "你": (1, 4, -14),
        "xy xyz": (2, 5, -29),
        "ab" * 100_000: (1, 100_001, -200_001),
    }
    rows = [*enumerate(cases), (None, "ab"), (None, "ab")]
    results = collect_sorted_by_doc_id(
        count_tokens(add_conflicting_columns(table(spark, rows), "n_tokens"), PIECES)
    )
    assert [row[-3:] for row in results] == [*cases.values(), cases["ab"], cases["ab"]]
    assert count_tokens(documents(spark, []), PIECES).isEmpty()
    assert count_tokens(documents(spark, [None]), PIECES).first().n_tokens == 0
    with pytest.raises(ValueError, match="pieces"):
        count_tokens(documents(spark, []), {})


def test_sample_counts_match_reference_unigram_tokenizer(spark, sample_dir):
    pieces = load_pieces()
    min_score = min(pieces.values())
    fallback_pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = Unigram([*fallback_pieces, *pieces.items()], unk_id=0, byte_fallback=True)

    def count_reference_tokens(text):
        pretokens = re.findall("[▁\n][^▁\n]*", f" {text}".replace(" ", "▁"))
        return sum(len(model.tokenize(pretoken)) for pretoken in pretokens)

    texts = [
        row.text
        for row in collect_sorted_by_doc_id(
            queries.read_table(spark, sample_dir, "documents")
        )
    ]
    counts = [
        row.n_tokens
        for row in collect_sorted_by_doc_id(
            queries.document_token_counts(spark, sample_dir)
        )
    ]
    assert counts == list(map(count_reference_tokens, texts))

    bpe_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer("piece_bpe_32k.model")
    )
    assert sum(counts) == pytest.approx(
        sum(map(len, bpe_tokenizer.encode(texts))), rel=0.05
    )
