"""Vectorized Arrow and NumPy helpers for processing batches of text in bounded memory."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate bytes of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharClass(IntEnum):
    """Character class of a code point. ``LOWER`` includes uncased letters and combining marks."""

    SPACE = 0
    UPPER = 1
    LOWER = 2
    DIGIT = 3
    PAUSE = 4
    SYMBOL = 5


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, in text order."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[self.codes]


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` bytes, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    yield from (slice(start, end) for start, end in pairwise(bounds))
    # Release unused memory so that an idle worker does not retain its peak allocation.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words.of(word_lists.values, word_lists.offsets.to_numpy())


def split_before(data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray) -> Words:
    """Split texts before each byte flagged in ``split_mask``, preserving all bytes."""
    split_mask = np.append(split_mask, True)
    split_mask[bounds] = True
    starts = np.flatnonzero(split_mask)
    tokens = binary_from_offsets(data, starts).view(pa.large_string())
    return Words.of(tokens, np.searchsorted(starts, bounds))


def binary_from_offsets(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the segments of ``items`` delimited by ``offsets`` as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the bounds of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the bounds of each text."""
    utf32_bytes = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is much faster for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` items, indexed by start position."""
    num_windows = max(len(items) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes ^= items[offset : offset + num_windows]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table that maps every code point to its :class:`CharClass`."""
    class_by_category = {
        "L": CharClass.LOWER,
        "M": CharClass.LOWER,
        "N": CharClass.DIGIT,
    }

    def classify(character: str) -> CharClass:
        category = unicodedata.category(character)
        if category in ("Lu", "Lt"):
            return CharClass.UPPER
        if character.isspace():
            return CharClass.SPACE
        if character in ".,;:?'\"()-":
            return CharClass.PAUSE
        return class_by_category.get(category[0], CharClass.SYMBOL)

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)
