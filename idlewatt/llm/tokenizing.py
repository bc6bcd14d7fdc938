"""Tokenizer file loading and batch text encoding."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from idlewatt.llm import arrays, storage

TOKEN_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 256 << 20
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes covering all whitespace characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# tiktoken's rank-based merging is fastest on short segments. Longer ones fall back to `tokenizers`.
MAX_RANKED_BYTES = 1000


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file small enough to broadcast. Resolve bare names in ``$TOKENIZER_DIR``."""
    path = str(path)
    if "/" not in path:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"give the full path of {path}, or set TOKENIZER_DIR")
        path = f"{os.environ['TOKENIZER_DIR']}/{path}"
    with storage.open_stream(path if ":" in path else os.path.abspath(path)) as stream:
        content = stream.read()
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return content


@lru_cache(maxsize=2)
def encoder_for(tokenizer_json: bytes) -> Encoder:
    """Return an encoder, cached per worker for reuse across tasks."""
    return Encoder(tokenizer_json)


class Encoder:
    """Encodes texts as token IDs using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level BPE never merges across the space or newline before a word. Texts are split
    at those boundaries and each distinct segment is encoded once with tiktoken, using the file's
    vocabulary ranks, which is about ten times as fast. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._json = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranked = (
            _build_tiktoken_encoding(config) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets that delimit each text."""
        if self._ranked is None:
            encoded = self._encode_each(texts)
            bounds = np.arange(len(texts) + 1)
        else:
            words = self._cut(texts)
            encoded = self._encode_distinct(words.distinct).take(words.codes)
            bounds = words.bounds
        data, offsets = arrays.flatten_bytes(encoded)
        return data.view(TOKEN_DTYPE), offsets[bounds] // TOKEN_DTYPE.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cut(self, texts: pa.Array) -> arrays.Words:
        data, bounds = arrays.flatten_bytes(texts)
        can_start_word = np.ones(256, bool)
        can_start_word[
            WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
        ] = False
        before_word = np.roll(can_start_word[data], -1)
        before_word[bounds[bounds > 0] - 1] = False
        return arrays.split_before(
            data, bounds, ((data == 0x20) | (data == 0x0A)) & before_word
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_DTYPE).tobytes() for enc in encodings],
            pa.large_binary(),
        )

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        needs_fallback = pc.greater(pc.binary_length(segments), MAX_RANKED_BYTES)
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(segments, token))
        fast_path_segments = pc.if_else(needs_fallback, "", segments).to_numpy(
            zero_copy_only=False
        )
        ids = pa.array(
            map(self._ranked.encode_ordinary, fast_path_segments), pa.list_(pa.uint32())
        )
        encoded = arrays.binary_from_offsets(
            ids.values.to_numpy(), ids.offsets.to_numpy()
        )
        if not needs_fallback.true_count:
            return encoded
        return pc.replace_with_mask(
            encoded, needs_fallback, self._encode_each(segments.filter(needs_fallback))
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE with no unsupported options and token IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    # The vocabulary stores printable bytes as is and maps the rest to code points from U+0100 up.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
    )
    model = config["model"]
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
