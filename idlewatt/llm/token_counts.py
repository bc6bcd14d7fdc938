"""Count tokens with a unigram model, using a trie to reuse results for common prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore arranges
the distinct pre-tokens of a batch in a trie, computes one Viterbi score per node, and records the
token count at each terminal node. A text's count is the sum over its pre-tokens. No text or
pre-token is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from idlewatt.llm import arrays
from idlewatt.llm.frames import annotate
from idlewatt.llm.tokenizing import read_tokenizer

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
SPACE_SIGN = "▁"
UNKNOWN_PENALTY = 10.0
MAX_PIECES = 1_000_000
# Larger slices allow more prefix reuse.
SLICE_BYTES = 4 << 20

# Prefix state: the score and token count of its best segmentation, plus its partial piece matches.
# Each partial match holds a vocabulary trie position and the score and count before the piece.
TrieNode = tuple[float, int, list[tuple[dict, float, int]]]


class UnigramCounter:
    """Finds the Viterbi segmentation of pre-tokens into pieces with known log-probabilities."""

    def __init__(self, pieces: Mapping[str, float]):
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # Trie mapping each character to [children, score of the piece ending at this node].
        self._vocabulary: dict[str, list] = {}
        for piece, score in pieces.items():
            node = [self._vocabulary, None]
            for char in piece.replace(SPACE_SIGN, " "):
                node = node[0].setdefault(char, [{}, -math.inf])
            node[1] = score
        self.nodes = 0

    def terminals(self, pretokens: Iterable[str]) -> Iterator[tuple[float, int]]:
        """Yield the score and token count of each pre-token.

        Sorted input gives a depth-first traversal of the trie, so each node is computed exactly
        once. A node is retained only while it is on the next pre-token's path.
        """
        path: list[TrieNode] = [(0.0, 0, [(self._vocabulary, 0.0, 0)])]
        for pretoken, next_pretoken in pairwise(chain(pretokens, [""])):
            common_prefix_len = 0
            for left, right in zip(pretoken, next_pretoken):
                if left != right:
                    break
                common_prefix_len += 1
            node, suffix = path[-1], pretoken[len(path) - 1 :]
            for char in suffix:
                node = self._child(node, char)
                if len(path) <= common_prefix_len:
                    path.append(node)
            del path[common_prefix_len + 1 :]
            self.nodes += len(suffix)
            yield node[:2]

    def _child(self, parent: TrieNode, char: str) -> TrieNode:
        best_score = -math.inf
        n_tokens = 0
        partial_matches = []
        for transitions, prefix_score, prefix_tokens in parent[2]:
            if node := transitions.get(char):
                children, score = node
                if prefix_score + score > best_score:
                    best_score = prefix_score + score
                    n_tokens = prefix_tokens + 1
                if children:
                    partial_matches.append((children, prefix_score, prefix_tokens))
        # The last lookup was for the character alone. If it is not a piece, try byte fallback.
        if (not node or node[1] == -math.inf) and parent[
            0
        ] + self._unknown > best_score:
            best_score = parent[0] + self._unknown
            n_tokens = parent[1] + len(char.encode())
        partial_matches.append((self._vocabulary, best_score, n_tokens))
        return best_score, n_tokens, partial_matches


def load_pieces(path: str = "piece_bpe_32k.model") -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log-probabilities.

    Unigram models store log-probabilities directly. BPE models only store ranks, which are
    converted using Zipf's law, so the resulting token counts approximate the true BPE counts.
    """
    model = SentencePieceProcessor(model_proto=read_tokenizer(path))
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` of the full text to each row.

    A space is prepended to the text, and a pre-token starts at every space and newline. Each is
    split into its most likely sequence of ``pieces``, with ties broken by the longest final piece.
    An out-of-vocabulary character counts as one token per UTF-8 byte.

    Null or empty texts get zeros. Duplicate rows are preserved, other columns may be null, existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    if not 0 < len(pieces) <= MAX_PIECES:
        raise ValueError(f"there must be 1 to {MAX_PIECES} pieces, not {len(pieces)}")
    counter = docs.sparkSession.sparkContext.broadcast(UnigramCounter(pieces))
    schema = "n_pretokens long, n_tokens long, log_probability double"
    return annotate(
        docs, schema, lambda texts: _count_batch(texts, counter.value), SLICE_BYTES
    )


def _count_batch(texts: pa.Array, counter: UnigramCounter) -> dict:
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, bounds = arrays.flatten_bytes(prefixed)
    words = arrays.split_before(data, bounds, (data == ord(" ")) | (data == ord("\n")))
    order = pc.sort_indices(words.distinct).to_numpy()
    sorted_words = words.distinct.take(order).to_numpy(zero_copy_only=False)
    terminals = np.empty(len(order), [("score", float), ("tokens", np.int64)])
    terminals[order] = np.fromiter(
        counter.terminals(sorted_words), terminals.dtype, len(order)
    )

    text_ids = arrays.segment_ids(words.bounds)
    scores, token_counts = (
        np.bincount(text_ids, terminals[name][words.codes], len(texts))
        for name in ("score", "tokens")
    )
    return {
        "n_pretokens": np.diff(words.bounds),
        "n_tokens": token_counts.astype(np.int64),
        "log_probability": scores,
    }
