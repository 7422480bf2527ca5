"""Build per-document shingle sets, sorted by ascending document frequency for prefix filtering.

Document frequencies are exact and computed in a single pass over the texts. Each chunk of documents sends its distinct
shingles and their local counts to the shards that own their hash ranges, and receives the global counts back. A
frequent shingle therefore costs its shard only one entry per chunk. Lists are varint-encoded for the shuffle, at about
twelve bytes per shingle in total.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.llm.ragged import (
    lengths_to_offsets,
    to_list_array_at_row,
    parent_indices,
    encode_varints,
    local_indices,
    runs,
    sums,
    to_list_array,
    decode_varints,
)
from ienami.llm.words import (
    hash_strings,
    ngram_hashes,
    with_chunk_ids,
    iter_chunks,
    split_words,
    sanitized_text,
)

# Size of the hash that identifies a shingle. Collisions only matter within a pair of compared documents.
HASH_BITS = 60
TEXT_BYTES_PER_SHARD = 4 << 20

# One message per chunk also carries the chunk's posting lists (`holders`, `doc_ids`), which the shard passes through.
_SHARD_MESSAGE_SCHEMA = "shard bigint, portion bigint, shingles binary, counts binary, holders binary, doc_ids array<bigint>"
_SHINGLE_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, shingles array<bigint>, n_prefix bigint, anchor bigint"


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and prefix-filter columns for a Jaccard join at `threshold`.

    `shingles` holds the IDs of shingles shared with another row, rarest first. Unshared shingles cannot match and are
    omitted, but still count towards the prefix length, so only the first `n_prefix` IDs are in the prefix. If
    `n_prefix` is 0, the row has no match and its list is empty. `anchor` is the first prefix shingle that is at least
    half as frequent as the last; rows with similar prefixes tend to share an anchor.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        -(-text_bytes // TEXT_BYTES_PER_SHARD),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_messages(chunk_id, chunk, shingle_size, n_shards)
            for chunk_id, chunk in with_chunk_ids(iter_chunks(batches))
        )

    def assemble_sets(replies: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(replies.sort_by("shard"), n_shards, threshold)

    # Sort so that chunking is deterministic across task retries.
    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), sanitized_text()
    ).sortWithinPartitions("doc_id", "text")
    replies = (
        sorted_docs.mapInArrow(emit_messages, _SHARD_MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            _count_document_frequencies, f"{_SHARD_MESSAGE_SCHEMA}, elsewhere binary"
        )
    )
    return replies.groupBy("portion").applyInArrow(assemble_sets, _SHINGLE_SETS_SCHEMA)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word shingle, after ASCII lowercasing.

    A non-empty text with fewer than `shingle_size` words yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.numbers]
    text_idx = parent_indices(words.lengths)
    parts = list(
        ngram_hashes(word_hashes, text_idx, range(shingle_size, shingle_size + 1))
    )
    is_short = np.repeat(words.lengths < shingle_size, words.lengths)
    for length, (parent_idx, hashes) in enumerate(
        ngram_hashes(word_hashes[is_short], text_idx[is_short], range(1, shingle_size)),
        1,
    ):
        is_full_text = words.lengths[parent_idx] == length
        parts.append((parent_idx[is_full_text], hashes[is_full_text]))
    text_idx, hashes = map(np.concatenate, zip(*parts))
    return text_idx, (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _build_shard_messages(
    chunk_id: int, chunk: pa.RecordBatch, shingle_size: int, n_shards: int
) -> pa.RecordBatch:
    """Range-partition and delta-encode a chunk's distinct shingle hashes, returning one row per target shard."""
    text_idx, hashes = hash_shingles(chunk["text"], shingle_size)
    hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    shingle_idx, postings = np.divmod(
        runs(np.sort(shingle_idx * len(chunk) + text_idx))[0], len(chunk)
    )

    shard_by_hash, offsets = np.divmod(hashes, (1 << HASH_BITS) // n_shards + 1)
    shard_ids, lengths = (
        runs(shard_by_hash) if len(shard_by_hash) else np.zeros((2, 1), np.int64)
    )
    deltas = np.where(local_indices(lengths) == 0, offsets, np.diff(offsets, prepend=0))
    postings_row = int(hashes.sum()) % len(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "portion": np.full(len(shard_ids), chunk_id),
            "shingles": encode_varints(deltas, lengths),
            "counts": encode_varints(np.bincount(shingle_idx), lengths),
            "holders": encode_varints(
                postings,
                np.where(np.arange(len(shard_ids)) == postings_row, len(postings), 0),
            ),
            "doc_ids": to_list_array_at_row(
                chunk["doc_id"], postings_row, len(shard_ids)
            ),
        }
    )


def _count_document_frequencies(parcels: pa.Table) -> pa.Table:
    """Add `elsewhere`, each shingle's document count in other chunks, and replace `shingles` with shared-shingle IDs."""
    deltas, lengths = decode_varints(parcels["shingles"])
    counts, _ = decode_varints(parcels["counts"])
    prefix_sums = lengths_to_offsets(deltas)
    offsets = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    _, shingle_idx = np.unique(offsets, return_inverse=True)
    totals = np.bincount(shingle_idx, counts).astype(np.int64)
    doc_freqs = totals[shingle_idx]
    shingle_ids = encode_varints(
        np.cumsum(totals > 1)[shingle_idx[doc_freqs > 1]], sums(doc_freqs > 1, lengths)
    )
    replies = parcels.drop_columns("shingles").append_column("shingles", shingle_ids)
    return replies.append_column(
        "elsewhere", encode_varints(doc_freqs - counts, lengths)
    )


def _assemble_shingle_sets(
    replies: pa.Table, n_shards: int, threshold: Fraction
) -> pa.Table:
    doc_ids = pc.list_flatten(replies["doc_ids"])
    counts = decode_varints(replies["counts"])[0]
    doc_idx = decode_varints(replies["holders"])[0]
    doc_freqs = counts + decode_varints(replies["elsewhere"])[0]
    shingle_ids, ids_per_shard = decode_varints(replies["shingles"])
    shingle_ids = shingle_ids * n_shards + np.repeat(
        np.asarray(replies["shard"]), ids_per_shard
    )

    is_shared = doc_freqs > 1
    set_sizes = np.bincount(doc_idx, minlength=len(doc_ids))
    doc_idx = doc_idx[np.repeat(is_shared, counts)]
    shingle_idx = parent_indices(counts[is_shared])
    lengths = np.bincount(doc_idx, minlength=len(doc_ids))
    min_overlap = np.maximum(
        -(-set_sizes * threshold.numerator // threshold.denominator), 1
    )
    n_prefix = np.maximum(lengths - min_overlap + 1, 0)
    lengths[n_prefix == 0] = 0

    # Shingles arrive in hash order, so the stable sort breaks frequency ties by hash.
    selected = np.flatnonzero(n_prefix[doc_idx])
    doc_freqs = doc_freqs[is_shared]
    shingle_idx = shingle_idx[selected][
        np.lexsort((doc_freqs[shingle_idx[selected]], doc_idx[selected]))
    ]
    shingle_ids = np.append(shingle_ids[shingle_idx], -1)
    doc_freqs = np.append(doc_freqs[shingle_idx], 0)

    starts = lengths_to_offsets(lengths)[:-1]
    too_rare = 2 * doc_freqs[:-1] < np.repeat(doc_freqs[starts + n_prefix - 1], lengths)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": set_sizes,
            "shingles": to_list_array(shingle_ids[:-1], lengths),
            "n_prefix": n_prefix,
            "anchor": pa.array(
                shingle_ids[starts + sums(too_rare, lengths)], mask=n_prefix == 0
            ),
        }
    )
