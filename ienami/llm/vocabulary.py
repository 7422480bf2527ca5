"""Build a corpus vocabulary with token IDs in descending frequency order, and encode texts as ID sequences.

A token is either an ASCII-lowercased word delimited by ASCII whitespace, or the end-of-sequence (EOS) marker appended
to every text. Tokens are identified by a 64-bit hash. The vocabulary table can be any size: its head (the most frequent
tokens) is shipped in the task closure, and its tail is looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ienami.llm.ragged import (
    lengths_to_offsets,
    from_list_array,
    encode_varints,
    sums,
    to_list_array,
    decode_varints,
)
from ienami.llm.tables import freeing_shuffles, materialize_and_free_shuffle
from ienami.llm.words import hash_strings, iter_chunks, split_words, sanitized_text
from ienami.sources.folders import materialize, materialized

HEAD_TOKENS = 1 << 20
TOKEN_ID_CHUNK_BYTES = 1 << 20

_EOS_HASH = 0
_LISTED_COUNTS = 1 << 17


@dataclass(frozen=True)
class TokenFrequencies:
    """Run-length encoded token counts. `firsts` holds each run's first token ID; the last run is the unknown token.

    A corpus of N tokens has fewer than sqrt(2 N) distinct counts, so this stays small for any vocabulary size.
    """

    firsts: np.ndarray
    counts: np.ndarray
    end: int

    @property
    def unknown(self) -> int:
        """The ID for out-of-vocabulary tokens, which equals the vocabulary size."""
        return int(self.firsts[-1])

    @property
    def total(self) -> int:
        """The total number of token occurrences."""
        return int(np.diff(self.firsts) @ self.counts[:-1])

    @cached_property
    def _head_counts(self) -> np.ndarray:
        """Counts of the most frequent tokens indexed by ID, so that most lookups avoid a binary search."""
        return np.repeat(
            self.counts,
            np.diff(
                np.minimum(np.append(self.firsts, self.unknown + 1), _LISTED_COUNTS)
            ),
        )

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """Return the count for each token ID in `numbers`."""
        counts = self._head_counts.take(numbers, mode="clip")
        rare = np.flatnonzero(numbers >= len(self._head_counts))
        counts[rare] = self.counts[
            np.searchsorted(self.firsts, numbers[rare], "right") - 1
        ]
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Convert counts to unigram probabilities, with add-0.5 smoothing over all tokens including the unknown one."""
        return (counts + 0.5) / (self.total + 0.5 * (self.unknown + 1))


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from token hash (`token`) to token ID (`number`), plus the token frequencies."""

    table: DataFrame
    frequencies: TokenFrequencies


def build_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count all tokens and assign their IDs. A null text contributes only EOS, and rows are not deduplicated."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, token_idx, _ = _tokenize_and_hash(chunk["text"])
            yield pa.record_batch({"token": hashes, "n": np.bincount(token_idx)})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_tokens, "token bigint, n bigint"
    )
    sorted_counts = (
        partial_counts.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token")
    )
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }

    # Generated IDs are consecutive within each sorted partition, so one offset per partition makes them contiguous.
    # Writing the table in ID order enables data skipping when scanning only its head or tail.
    with freeing_shuffles(docs.sparkSession), materialized(
        sorted_counts.withColumns(id_cols)
    ) as counts:
        offset = (
            F.sum("size").over(Window.orderBy("part")) - F.col("size") - F.col("first")
        )
        partition_stats = counts.groupBy("part").agg(
            F.count("*").alias("size"), F.min("serial").alias("first")
        )
        with_offsets = counts.join(
            F.broadcast(partition_stats.withColumn("shift", offset)), "part"
        )
        table = materialize(
            with_offsets.select(
                "token", (F.col("serial") + F.col("shift")).alias("number")
            )
        )
        histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])

    run_starts = lengths_to_offsets(np.asarray(histogram["count"]))
    eos = table.filter(F.col("token") == _EOS_HASH).select("number").collect()
    return Vocabulary(
        table,
        TokenFrequencies(
            run_starts, np.append(histogram["n"], 0), eos[0].number if eos else 0
        ),
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and varint-encoded token IDs (`numbers`), materialized in scratch space."""
    unknown_id = vocabulary.frequencies.unknown
    head = (
        vocabulary.table.filter(F.col("number") < HEAD_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    placeholder_id = len(head)
    head_hashes = np.append(head["token"], np.iinfo(np.int64).max)
    head_ids = np.append(head["number"], placeholder_id).astype(np.int32)

    def encode_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, token_idx, lengths = _tokenize_and_hash(chunk["text"])
            head_idx = np.searchsorted(head_hashes, hashes)
            ids = np.where(
                head_hashes[head_idx] == hashes, head_ids[head_idx], placeholder_id
            )[token_idx]
            tail_hashes = to_list_array(
                hashes[token_idx[ids == placeholder_id]],
                sums(ids == placeholder_id, lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "numbers": encode_varints(ids, lengths),
                    "rest": tail_hashes,
                }
            )

    def fill_placeholders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, TOKEN_ID_CHUNK_BYTES, "numbers"):
            ids, lengths = decode_varints(chunk["numbers"])
            ids[ids == placeholder_id] = from_list_array(chunk["rest"])[0]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "numbers": encode_varints(ids, lengths)}
            )

    schema = "doc_id bigint, numbers binary"
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    with_placeholders = texts.mapInArrow(encode_head, f"{schema}, rest array<bigint>")
    if placeholder_id == unknown_id:
        return materialize_and_free_shuffle(with_placeholders.drop("rest"))

    with materialized(
        with_placeholders.withColumn("row", F.monotonically_increasing_id())
    ) as staged:
        entries = F.collect_list(
            F.struct("place", F.coalesce("number", F.lit(unknown_id)).alias("number"))
        )
        tail_ids = (
            staged.select("row", F.posexplode("rest").alias("place", "token"))
            .join(
                vocabulary.table.filter(F.col("number") >= placeholder_id),
                "token",
                "left",
            )
            .groupBy("row")
            .agg(F.sort_array(entries)["number"].alias("rest"))
        )
        return materialize_and_free_shuffle(
            staged.drop("rest")
            .join(tail_ids, "row", "left")
            .mapInArrow(fill_placeholders, schema)
        )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each occurrence's index into them, and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(hash_strings(words.vocabulary).view(np.int64), _EOS_HASH)
    return (
        hashes,
        np.insert(words.numbers, np.cumsum(words.lengths), len(hashes) - 1),
        words.lengths + 1,
    )
