"""Hashed character n-grams, used instead of word tokens because Japanese has no word delimiters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ienami.functions.batches import map_in_slices
from ienami.functions.text import nfkc_list
from ienami.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2^64 / golden ratio, the standard Fibonacci hashing multiplier


def compute_ngram_buckets(
    texts: pa.Array, ngram_sizes: tuple[int, ...], hash_bits: int
) -> pa.ListArray:
    """Hash the character n-grams of each NFKC-normalised text to bucket indices below 2**hash_bits.

    Vectorised hashing of code points is much faster than extracting each n-gram as a substring.
    It also uses many times the input size in memory, so process full batches through `map_in_slices`.
    """
    normalised = [text or "" for text in nfkc_list(texts)]
    text_lengths = np.array([len(text) for text in normalised], dtype=np.int64)
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    remaining_chars = np.repeat(text_lengths.cumsum(), text_lengths) - np.arange(
        len(code_points)
    )

    hashes, buckets = np.ones_like(code_points), []
    for n in range(1, max(ngram_sizes) + 1):
        hashes = (hashes + np.roll(code_points, 1 - n)) * _HASH_MULTIPLIER
        if n in ngram_sizes:
            buckets.append((hashes >> np.uint64(64 - hash_bits)).astype(np.int32))
    in_bounds = remaining_chars[:, None] >= sorted(ngram_sizes)
    counts = sum(np.maximum(text_lengths - n + 1, 0) for n in ngram_sizes)
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()).astype(np.int32),
        np.column_stack(buckets)[in_bounds],
    )


def hashed_ngrams(text: Column, ngram_sizes: tuple[int, ...], hash_bits: int) -> Column:
    """Apply `compute_ngram_buckets` to a text column as an Arrow UDF."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return map_in_slices(
            lambda batch_slice: compute_ngram_buckets(
                batch_slice, ngram_sizes, hash_bits
            ),
            texts,
        )

    return F.arrow_udf(hash_batch, "array<int>")(text)
