"""Word shingling, bottom-k sketches and pairwise comparison within bounded tiles of documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from idlewatt.llm.arrays import (
    Words,
    segment_ids,
    sorted_distinct,
    split_words,
    window_hashes,
)
from idlewatt.parameters import check_count

# Pads the sketch of a set with fewer than k shingles.
_SENTINEL_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate filtering settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their ``width``-word shingles is at least
    ``percent``. Sketches hold ``k`` hashes, and a pair is compared exactly if its estimate is at
    most ``margin`` points below the threshold. With the defaults, this filter's false negative
    rate is about 5e-6 for a pair at the threshold and about 2e-8 at 80 percent similarity.
    """

    width: int = 5
    percent: int = 75
    k: int = 64
    margin: int = 25

    def __post_init__(self):
        check_count(self.width, "width")
        check_count(self.percent, "percent", 100)
        check_count(self.k, "k")
        if not 0 <= self.margin < self.percent:
            raise ValueError(
                f"margin must be from 0 to below percent, not {self.margin!r}"
            )

    @property
    def least_estimate(self) -> int:
        return self.percent - self.margin


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. The first k form its sketch."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width).view(np.int64)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return sorted_distinct(shingle_hashes[start : end - width + 1])
        return window_hashes(word_hashes[start:end], max(end - start, 1)).view(np.int64)

    return [get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())]


def describe_sets(texts: pa.Array, width: int, retained: int | None) -> dict:
    """Return each set's size, 128-bit digest and ``retained`` smallest hashes (all if ``None``)."""
    sets = shingle_sets(texts, width)
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
        "values": [hashes[:retained] for hashes in sets],
    }


def find_tile_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the links that merge components in a tile, as ``list``, ``component`` and ``other``.

    Each ``asks`` row is compared with the ``answers`` rows it is not yet connected to, so there
    are fewer links than rows. Pairs that share an ``earlier`` list are handled by that list.
    """
    sets = list(tile["values"].to_numpy())
    sizes = np.array([len(hashes) for hashes in sets])
    sketches = np.full((len(sets), config.k), _SENTINEL_HASH)
    for sketch, hashes in zip(sketches, sets):
        sketch[: len(hashes)] = hashes[: config.k]
    component = tile["component"].to_numpy().copy()
    pending = tile["answers"].to_numpy().copy()
    lists = tile["earlier"].combine_chunks()
    earlier_lists = Words.of(
        lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    )
    entry_rows = segment_ids(earlier_lists.bounds)
    links = []
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        pending[row] = False
        min_sizes = np.minimum(sizes, sizes[row])
        max_sizes = np.maximum(sizes, sizes[row])
        is_candidate = pending & (component != component[row])
        is_candidate[entry_rows[_shared_value_mask(row, earlier_lists)]] = False
        targets = np.flatnonzero(
            is_candidate & (100 * min_sizes >= config.percent * max_sizes)
        )
        if not len(targets):
            continue
        for target in targets[
            _passes_sketch_filter(sketches[row], sketches[targets], config)
        ]:
            disconnected = component[target] != component[row]
            if disconnected and _meets_jaccard_threshold(
                sets[row], sets[target], config.percent
            ):
                links.append((row, target))
                component[component == component[target]] = component[row]
    sources, targets = np.array(links, np.int64).reshape(-1, 2).T
    source_rows = tile.select(["list", "component"]).take(sources)
    return source_rows.append_column("other", tile["component"].take(targets))


def _shared_value_mask(row: int, values: Words) -> np.ndarray:
    """Return a mask over all rows' values, marking those that also occur in ``row``."""
    in_row = np.zeros(len(values.distinct), bool)
    in_row[values.codes[values.bounds[row] : values.bounds[row + 1]]] = True
    return in_row.take(values.codes)


def _passes_sketch_filter(
    sketch: np.ndarray, candidates: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Test each pair's Jaccard estimate, computed from the k smallest hashes of their union."""
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
    )
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_union_sketch = (np.cumsum(~is_duplicate, axis=1) <= config.k) & (
        merged != _SENTINEL_HASH
    )
    overlap = (is_duplicate & in_union_sketch).sum(axis=1)
    return 100 * overlap >= config.least_estimate * (
        in_union_sketch.sum(axis=1) - overlap
    )


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)
