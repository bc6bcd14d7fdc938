"""Pack documents into training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks are hash-partitioned into shards, so every shard has the same length
distribution regardless of source skew or duplicates. Spark sorts each shard, and a task packs the
chunks in one streaming pass, tracking only the remaining capacity of its open sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from idlewatt.llm import arrays
from idlewatt.llm.frames import prepare_workers, text_column
from idlewatt.llm.tokenizing import encoder_for, read_tokenizer
from idlewatt.parameters import check_count

SEQUENCE_CAPACITY = 2048
# Large enough that the waste from each shard's last, partly filled sequence is negligible.
DOCUMENTS_PER_SHARD = 20_000
# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
SLICE_BYTES = 4 << 20


class OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree for best-fit lookups.

    Leaf ``r`` holds ``r`` if some bin has exactly that much capacity left, and 0 otherwise. Each
    internal node holds the maximum of its children. Lookups and updates take ``log2(capacity)`` steps.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            bin_id = self._with_room[remaining].pop()
            self._update(remaining)
        else:
            remaining, bin_id = self.capacity, self.opened
            self.opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._update(remaining - length)
        return bin_id, self.capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def chunk_documents(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and chunk texts, returning ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded in full with the given ``tokenizers`` file, and ``end_id`` is appended.
    Documents longer than ``capacity`` are split into chunks of that size; only the first may be
    shorter. ``piece`` is the zero-based chunk index, ``start`` is the chunk's token offset in the
    document, and ``ids`` holds the token ids as little-endian unsigned 32-bit integers.

    Null and empty texts yield the single token ``end_id``. Duplicate rows are chunked separately,
    null ids are preserved, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    check_count(capacity, "capacity")
    prepare_workers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer)
    )
    chunk_batches = partial(
        _cut, tokenizer=tokenizer_broadcast, capacity=capacity, end_id=end_id
    )
    texts = docs.select(col("doc_id").cast("long"), text_column().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def estimate_num_shards(docs: DataFrame) -> int:
    """Estimate the shard count from the number of documents, as each has at most one partial chunk."""
    return docs.count() // DOCUMENTS_PER_SHARD + 1


def pack_pieces(
    chunks: DataFrame, shards: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    The chunks in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Ties on length are broken by ``doc_id`` and ``piece``, so the result does not depend on input
    partitioning. Sequence ids are unique but not consecutive.

    Chunks whose length is null or outside 1 to ``capacity`` are not packed and get nulls. Duplicate
    rows are packed separately and existing output columns are overwritten. Empty input returns an
    empty DataFrame.
    """
    check_count(shards, "shards")
    check_count(capacity, "capacity")
    prepare_workers(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    shard_id = pmod(F.hash("doc_id", "piece", "length"), lit(shards))
    sorted_chunks = chunks.repartitionById(shards, shard_id).sortWithinPartitions(
        desc("length"), "doc_id", "piece"
    )
    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return sorted_chunks.mapInArrow(
        partial(_pack_batches, shards=shards, capacity=capacity), schema
    )


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_CAPACITY, **tokenizer_kwargs
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack the chunks with :func:`pack_pieces`."""
    chunks = chunk_documents(docs, capacity=capacity, **tokenizer_kwargs)
    return pack_pieces(chunks, estimate_num_shards(docs), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and chunk ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _cut(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(tokenizer.value)
    for batch in batches:
        for batch_slice in arrays.iter_slices(batch["text"], SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"][batch_slice])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_bounds = arrays.lengths_to_bounds(-(-doc_lengths // capacity))
            doc_index = arrays.segment_ids(chunk_bounds)
            row_index = np.arange(len(doc_index))
            end = (
                doc_lengths[doc_index]
                - (chunk_bounds[doc_index + 1] - 1 - row_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_index),
                    "piece": (row_index - chunk_bounds[doc_index]).astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": arrays.binary_from_offsets(
                        ids, arrays.lengths_to_bounds(length)
                    ).cast(pa.binary()),
                }
            )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], shards: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity)
    shard_id = TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch["length"].fill_null(0).to_numpy()
        is_valid = (lengths > 0) & (lengths <= capacity)
        placements = np.zeros((len(lengths), 2), np.int64)
        placements[is_valid] = np.reshape(
            [*map(bins.place, lengths[is_valid].tolist())], (-1, 2)
        )
        bin_ids, offsets = placements.T
        batch = batch.append_column(
            "sequence_id", pa.array(bin_ids * shards + shard_id, mask=~is_valid)
        )
        yield batch.append_column("offset", pa.array(offsets, mask=~is_valid))
