"""Helpers for passing whole texts to Python workers in size-bounded chunks and splitting them into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ienami.llm.ragged import lengths_to_offsets

# Bytes of text a task processes at a time. A longer text is never split; it gets its own chunk.
CHUNK_BYTES = 4 << 20
# Two chunks, minus headroom for the text that pushes a batch over its limit.
BATCH_BYTES = CHUNK_BYTES * 15 // 8


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each occurrence's vocabulary index, and the word count per text."""

    vocabulary: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


def sanitized_text() -> Column:
    """Sanitize the `text` column for Python, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES` for the rest of the session. A longer text is still sent whole.

    Several copies of each batch are held off-heap, so Spark's much larger default uses a lot of memory per core.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order as evenly sized chunks, each with at most roughly `max_bytes` in `column`."""
    for batch in batches:
        offsets = lengths_to_offsets(np.asarray(pc.binary_length(batch[column])) + 1)
        bounds = np.unique(
            np.searchsorted(
                offsets, np.linspace(0, offsets[-1], -(-offsets[-1] // max_bytes) + 1)
            )
        )
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)
        # Python workers are reused, so the pool would otherwise retain freed memory across all later operators.
        pa.default_memory_pool().release_unused()


def with_chunk_ids(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each chunk with an ID that is unique within the stage, used to route results back to it."""
    return enumerate(chunks, TaskContext.get().partitionId() << 24)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one chunk at a time."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return apply_in_chunks(sanitized_text())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    lengths = np.asarray(pc.list_value_length(word_lists).fill_null(0), np.int64)
    return TokenizedTexts(
        words.dictionary, np.asarray(words.indices, np.int64), lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more element, using the SplitMix64 multipliers."""
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9) + next_values
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_hashes(
    tokens: np.ndarray, parent_idx: np.ndarray, orders: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the parent indices and hashes of all n-grams within a single parent sequence."""
    hashes = np.ones(len(tokens) + 1, np.uint64)
    for order in range(1, orders.stop):
        hashes = extend_hashes(hashes[:-1], tokens[order - 1 :])
        if order in orders:
            same_parent = parent_idx[: len(hashes)] == parent_idx[order - 1 :]
            yield parent_idx[order - 1 :][same_parent], hashes[same_parent]
