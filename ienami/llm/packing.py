"""Pack tokenised documents into training sequences using multiway differencing.

Follows Karmarkar and Karp, "The differencing method of set partitioning" (1982). Long documents first fill whole
sequences. Their remainders and the shorter documents are then packed into bins of nearly equal size. Each task
tokenises and packs its own documents, one bounded chunk at a time, so no shuffle is needed.
"""

import heapq
import math
import os
from bisect import insort
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    local_indices,
    to_binary,
)
from ienami.llm.tables import MIN_TASK_BYTES
from ienami.llm.tokens import TextEncoder, WordEncoder
from ienami.llm.words import iter_chunks, sanitized_text
from ienami.operators.joins import estimate_input_bytes

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.03,
    word_by_word: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per document piece.

    Each document is encoded with the `tokenizers` file and terminated with `end_id`. Every token belongs to exactly
    one piece. The columns are `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian uint32),
    `doc_tokens`, `sequence_id` (unique but not consecutive) and `offset` (in the sequence, contiguous from 0).

    Documents are split only where they exceed `capacity`, unless a chunk's fraction of extra sequences would then
    exceed `max_padding`, e.g. when all its documents are just over half a sequence. Its pieces are then halved.

    Set `word_by_word` for a tokenizer that splits on whitespace and discards it: each distinct word is then tokenised
    once, which gives the same ids several times faster.

    A null or empty text produces only `end_id`. Every row is treated as a document, even with a duplicate or null id.
    Other columns are ignored. Which documents share a sequence depends on how the input is partitioned.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "a sequence must hold at least one token, and padding cannot be negative"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (
            WordEncoder(tokenizer_json) if word_by_word else TextEncoder(tokenizer_json)
        )
        next_sequence_id = TaskContext.get().partitionId() << 36
        for chunk in iter_chunks(batches):
            token_ids, lengths = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, np.cumsum(lengths), end_id).astype(
                "<u4", copy=False
            )
            pieces = _place(
                chunk["doc_id"],
                token_ids,
                lengths + 1,
                capacity,
                max_padding,
                next_sequence_id,
            )
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    # Coalesce small partitions, as each would end in an underfilled sequence. Sort so task retries are deterministic.
    n_partitions = min(max(estimate_input_bytes(docs) // MIN_TASK_BYTES, 1), 1 << 27)
    coalesced = docs.select(F.col("doc_id").cast("long"), sanitized_text()).coalesce(
        n_partitions
    )
    return coalesced.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces in order and pad to `capacity`. Returns `sequence_id`, `n_tokens` and `ids`.

    A sequence whose length is a power of two can be batched as is, so it is not padded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = F.rpad("ids", 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def pack_into_bins(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin id, numbered consecutively from 0, such that no bin exceeds `capacity`.

    Starts from a lower bound on the bin count and keeps adding enough bins to hold the overflow until none remains.
    """
    n_bins = max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes))
    while True:
        bin_ids = partition_by_differencing(sizes, n_bins)
        overflow = int(np.maximum(np.bincount(bin_ids, sizes) - capacity, 0).sum())
        if not overflow:
            return bin_ids
        n_bins += -(-overflow // capacity)


def partition_by_differencing(sizes: Sequence[int], n_bins: int) -> np.ndarray:
    """Partition items into at most `n_bins` bins with nearly equal sums and return each item's bin id.

    A partial partition is an ascending list of its non-empty bins, each a (sum, representative item) pair. The two
    most imbalanced partitions are merged repeatedly, pairing the smallest bins of one with the largest of the other.
    """
    parents = np.arange(len(sizes))
    partitions = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, merged), (_, _, other) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        if len(merged) < len(other):
            merged, other = other, merged
        n_shared = max(len(merged) + len(other) - n_bins, 0)
        for i, (size, item) in enumerate(reversed(merged[:n_shared])):
            other_size, other_item = other[i]
            parents[other_item], other[i] = item, (size + other_size, item)
        del merged[:n_shared]
        for bin_entry in other:
            insort(merged, bin_entry)
        min_sum = merged[0][0] if len(merged) == n_bins else 0
        heapq.heappush(partitions, (min_sum - merged[-1][0], tiebreaker, merged))
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _split_and_pack(
    doc_lengths: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's document index, length and sequence index, splitting only as needed to meet `max_padding`."""
    n_full, remainders = np.divmod(doc_lengths, capacity)
    max_sequences = math.ceil(doc_lengths.sum() / capacity * (1 + max_padding)) + 1
    max_length = capacity
    while True:
        n_pieces = n_full + -(-remainders // max_length)
        doc_idx = parent_indices(n_pieces)
        remainder_idx = local_indices(n_pieces) - n_full[doc_idx]
        is_full = remainder_idx < 0
        lengths = np.where(
            is_full,
            capacity,
            np.minimum(remainders[doc_idx] - remainder_idx * max_length, max_length),
        )
        sequence_idx = np.cumsum(is_full) - 1
        sequence_idx[~is_full] = is_full.sum() + pack_into_bins(
            lengths[~is_full].tolist(), capacity
        )
        if sequence_idx.max() < max_sequences:
            return doc_idx, lengths, sequence_idx
        max_length //= 2


def _place(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    max_padding: float,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Split a chunk of documents into pieces and assign them to sequences numbered from `first_sequence_id`."""
    doc_idx, lengths, sequence_idx = _split_and_pack(doc_lengths, capacity, max_padding)
    starts = lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(doc_lengths)[doc_idx]
    order = np.argsort(sequence_idx, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = lengths_to_offsets(lengths[order])[:-1]
    offsets -= lengths_to_offsets(np.bincount(sequence_idx, lengths).astype(np.int64))[
        sequence_idx
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": offsets,
        }
    )
