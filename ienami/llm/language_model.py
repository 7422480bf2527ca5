"""An unpruned trigram language model stored in a sharded Elias-Fano trie.

Each order is smoothed towards the next lower one (MacKay and Peto, "A hierarchical Dirichlet language model", 1995):

    P(w | v)    = (c(v w)   + s(v)   P(w))     / (c(v)   + s(v))
    P(w | u v)  = (c(u v w) + s(u v) P(w | v)) / (c(u v) + s(u v))

The smoothing strength s grows with the context's expected count, as does its number of distinct successors.

The trie stores n-grams in reverse (token first, then context) and is sharded by its first two levels. A context's
back-off weight s / (c + s) is applied in advance to the token that completes it (Heafield et al., "Language model rest
costs and space-efficient storage", 2012), so scoring a token takes one lookup in one shard. The model is never
broadcast or collected: trigrams are shuffled to the shards, which return one partial sum per document and shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.llm.elias_fano import Level, open_trie, write_trie
from ienami.llm.ragged import (
    lengths_to_offsets,
    lexicographic_argsort,
    to_list_array_at_row,
    parent_indices,
    encode_varints,
    runs,
    sums,
    decode_varints,
)
from ienami.llm.tables import materialize_and_free_shuffle
from ienami.llm.vocabulary import TOKEN_ID_CHUNK_BYTES, TokenFrequencies
from ienami.llm.words import extend_hashes, with_chunk_ids, iter_chunks
from ienami.operators.joins import MAX_HOT_KEYS
from ienami.sources.folders import Folder

TOKENS_PER_SHARD = 1_000_000
# A very frequent bigram skews its shard. Shards above this multiple of the normal load use salted aggregation.
HIGH_FREQUENCY_THRESHOLD = 4
# A log10 probability is quantised to an integer number of steps above MIN_LOG10_PROB.
STEPS_PER_DECADE = 32
MIN_LOG10_PROB = -32

_COUNTS_SCHEMA = "shard bigint, counted binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
# `portion` is the chunk id. One request per chunk passes the per-document statistics through unchanged in `roster`.
_REQUEST_SCHEMA = f"shard bigint, portion bigint, runs binary, trigrams binary, roster array<struct<{_SCORES_SCHEMA}>>"
_RESPONSE_SCHEMA = (
    f"portion bigint, sums binary, roster array<struct<{_SCORES_SCHEMA}>>"
)


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model: the location and number of trie shards, unigram frequencies and smoothing parameters."""

    folder: str
    shards: int
    frequencies: TokenFrequencies
    strength: float
    growth: float

    def score(self, encoded: DataFrame) -> DataFrame:
        """Score every row produced by `encode_texts`, without truncation.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (unigram log10 probability) and
        `score` (trigram log10 probability). A null or empty text is just the end token. Duplicate rows and null ids are
        preserved, and identical texts get identical scores. A model fitted on an empty corpus scores every text 0.
        """
        requests = encoded.select("doc_id", "numbers").mapInArrow(
            self._ask, _REQUEST_SCHEMA
        )
        # Any task can open any shard, so Spark is free to split a hot shard's requests across partitions.
        replies = (
            requests.hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(self._answer, _RESPONSE_SCHEMA)
        )
        return replies.groupBy("portion").applyInArrow(
            _aggregate_scores, f"{_SCORES_SCHEMA}, score double"
        )

    def shard_file(self, shard: int) -> str:
        """Return the URI of a shard's file."""
        return f"{self.folder}/shard-{shard:07d}.arrow"

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the token count per shard for each chunk of encoded texts."""
        for chunk in iter_chunks(batches, TOKEN_ID_CHUNK_BYTES, "numbers"):
            _, shard_ids, lengths = self._route(
                self._trigrams(*decode_varints(chunk["numbers"]))
            )
            yield pa.record_batch({"shard": shard_ids, "n_tokens": lengths})

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the distinct trigrams and their counts for each chunk of encoded texts, one row per shard."""
        for chunk in iter_chunks(batches, TOKEN_ID_CHUNK_BYTES, "numbers"):
            trigrams = self._trigrams(*decode_varints(chunk["numbers"]))
            trigram_counts = self._merged(
                np.column_stack([trigrams, np.ones(len(trigrams), np.int64)])
            )
            order, shard_ids, lengths = self._route(trigram_counts)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "counted": encode_varints(
                        trigram_counts.take(order, 0).ravel(), 4 * lengths
                    ),
                }
            )

    def build(
        self, key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Incrementally merge a shard's counts and write its trie. For a salted group, yield the counts instead."""
        shard, salt = (part.as_py() for part in key)
        trigram_counts = np.empty((0, 4), np.int64)
        n_merged = 0
        for chunk in iter_chunks(batches, TOKEN_ID_CHUNK_BYTES, "counted"):
            trigram_counts = np.concatenate(
                [trigram_counts, decode_varints(chunk["counted"])[0].reshape(-1, 4)]
            )
            if len(trigram_counts) > 2 * max(n_merged, TOKENS_PER_SHARD):
                n_merged = len(trigram_counts := self._merged(trigram_counts))
        if salt is not None:
            for part in np.array_split(
                self._merged(trigram_counts),
                len(trigram_counts) // TOKENS_PER_SHARD + 1,
            ):
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "counted": encode_varints(part.ravel(), np.array([part.size])),
                    }
                )
            return

        nodes, leaf_idx = self._nodes(trigram_counts)
        codes = self._smooth(nodes, np.bincount(leaf_idx, trigram_counts[:, 3]))
        n_parents = [1, *(len(tokens) for _, tokens in nodes)]
        write_trie(
            [Level.of(*level, *rest) for level, *rest in zip(nodes, codes, n_parents)],
            self.shard_file(shard),
        )

    def look_up(self, levels: Sequence[Level], trigrams: np.ndarray) -> np.ndarray:
        """Return the quantised score of the longest matching n-gram for each token and its context.

        The queries are first built into their own trie, so each node is searched once and in ascending order.
        """
        query_nodes, leaf_idx = self._nodes(trigrams)
        (_, tokens), (unigram_idx, prev_tokens), (bigram_idx, _) = query_nodes
        codes = _quantise(
            self._after_one(
                0,
                self.frequencies.of(tokens)[unigram_idx],
                self.frequencies.of(prev_tokens),
            )
        )
        matched_nodes = np.zeros(1, np.int64)
        for depth, (level, (parent, token)) in enumerate(zip(levels, query_nodes)):
            active = np.flatnonzero(matched_nodes[parent] >= 0)
            found, node = level.children(matched_nodes[parent[active]], token[active])
            matched_nodes = np.full(len(parent), -1)
            matched_nodes[active[found]] = node
            if depth:
                codes = codes if depth == 1 else codes[bigram_idx]
                codes[active[found]] = level.codes[node]
        return codes[leaf_idx]

    def _trigrams(self, numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token with its two predecessors, nearest first. Texts are left-padded with the end token."""
        trigrams = np.column_stack([np.roll(numbers, lag) for lag in range(3)])
        trigrams[lengths_to_offsets(lengths)[:-1], 2] = self.frequencies.end
        return trigrams

    def _route(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices that sort rows by shard, the distinct shard ids and the row count of each shard."""
        tokens, prev_tokens = trigrams[:, :2].astype(np.uint64).T
        shard_ids = extend_hashes(tokens, prev_tokens) % np.uint64(self.shards)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        return order, *runs(shard_ids.view(np.int64)[order])

    def _nodes(
        self, trigrams: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return the (parent, token) arrays of each trie level and the leaf index of each row."""
        columns = np.ascontiguousarray(
            trigrams.T[:3], np.min_scalar_type(self.frequencies.unknown)
        )
        order = lexicographic_argsort(columns, self.frequencies.unknown.bit_length())
        levels, is_new = [], np.arange(len(order)) == 0
        for column in columns:
            tokens = column.take(order)
            has_new_parent = is_new.copy()
            is_new[1:] |= tokens[1:] != tokens[:-1]
            node_starts = np.flatnonzero(is_new)
            levels.append(
                (
                    has_new_parent.take(node_starts).cumsum() - 1,
                    tokens.take(node_starts).astype(np.int64),
                )
            )
        leaf_idx = np.empty_like(order)
        leaf_idx[order] = is_new.cumsum() - 1
        return levels, leaf_idx

    def _merged(self, counted: np.ndarray) -> np.ndarray:
        """Sum the counts by trigram, returning one row per distinct trigram."""
        (
            (_, tokens),
            (unigram_idx, prev_tokens),
            (bigram_idx, prev2_tokens),
        ), leaf_idx = self._nodes(counted)
        counts = np.bincount(leaf_idx, counted[:, 3]).astype(np.int64)
        return np.column_stack(
            [
                tokens[unigram_idx][bigram_idx],
                prev_tokens[bigram_idx],
                prev2_tokens,
                counts,
            ]
        )

    def _smooth(
        self, nodes: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return each level's smoothed, quantised scores. Unigrams get zeros, since every task has their counts."""
        (_, tokens), (unigram_idx, prev_tokens), (bigram_idx, prev2_tokens) = nodes
        end_id = self.frequencies.end
        token_counts = self.frequencies.of(tokens)[unigram_idx]
        prev_counts = self.frequencies.of(prev_tokens)
        bigram_counts = np.bincount(bigram_idx, counts)
        bigram_probs = self._after_one(bigram_counts, token_counts, prev_counts)
        backoff = np.where(
            tokens[unigram_idx] == end_id,
            1,
            1 / (1 + bigram_counts / self._pair_strength(prev_counts, token_counts)),
        )
        scaled_counts = counts / self._pair_strength(
            self.frequencies.of(prev2_tokens), prev_counts[bigram_idx]
        )
        trigram_scores = bigram_probs[bigram_idx] + np.where(
            prev_tokens[bigram_idx] == end_id, 0, scaled_counts
        )
        return [
            np.zeros_like(tokens),
            _quantise(bigram_probs * backoff),
            _quantise(trigram_scores * backoff[bigram_idx]),
        ]

    def _after_one(
        self,
        bigram_counts: np.ndarray | int,
        token_counts: np.ndarray,
        prev_counts: np.ndarray,
    ) -> np.ndarray:
        strength = self.strength * (1.0 + prev_counts) ** self.growth
        return (
            bigram_counts + strength * self.frequencies.probability(token_counts)
        ) / (prev_counts + strength)

    def _pair_strength(
        self, first_counts: np.ndarray, second_counts: np.ndarray
    ) -> np.ndarray:
        return (
            self.strength
            * (1 + first_counts / self.frequencies.total * second_counts) ** self.growth
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in with_chunk_ids(
            iter_chunks(batches, TOKEN_ID_CHUNK_BYTES, "numbers")
        ):
            token_ids, n_tokens = decode_varints(chunk["numbers"])
            counts = self.frequencies.of(token_ids)
            doc_stats = {
                "doc_id": chunk["doc_id"],
                "n_tokens": n_tokens,
                "n_known": sums(counts > 0, n_tokens),
                "base_score": sums(
                    np.log10(self.frequencies.probability(counts)), n_tokens
                ),
            }
            trigrams = self._trigrams(token_ids, n_tokens)
            order, shard_ids, lengths = self._route(trigrams)
            run_keys, run_lengths = runs(
                parent_indices(lengths) * len(chunk) + parent_indices(n_tokens)[order]
            )
            request_idx, doc_idx = np.divmod(run_keys, len(chunk))
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "portion": np.full(len(shard_ids), chunk_id),
                    "runs": encode_varints(
                        np.column_stack([doc_idx, run_lengths]).ravel(),
                        2 * np.bincount(request_idx),
                    ),
                    "trigrams": encode_varints(
                        trigrams.take(order, 0).ravel(), 3 * lengths
                    ),
                    "roster": to_list_array_at_row(
                        pa.record_batch(doc_stats).to_struct_array(),
                        len(token_ids),
                        len(shard_ids),
                    ),
                }
            )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, levels = None, []
        for chunk in iter_chunks(batches, TOKEN_ID_CHUNK_BYTES, "trigrams"):
            shard_ids, n_requests = runs(np.asarray(chunk["shard"]))
            for shard, start, size in zip(
                shard_ids, lengths_to_offsets(n_requests), n_requests
            ):
                if shard != current_shard:
                    current_shard = shard
                    levels = open_trie(self.shard_file(shard))
                requests = chunk.slice(start, size)
                codes = self.look_up(
                    levels, decode_varints(requests["trigrams"])[0].reshape(-1, 3)
                )
                doc_runs, lengths = decode_varints(requests["runs"])
                doc_runs[1::2] = sums(codes, doc_runs[1::2])
                yield pa.record_batch(
                    {
                        "portion": requests["portion"],
                        "sums": encode_varints(doc_runs, lengths),
                        "roster": requests["roster"],
                    }
                )


def fit_trigram_model(
    encoded: DataFrame,
    frequencies: TokenFrequencies,
    *,
    strength: float = 4.0,
    growth: float = 0.8,
) -> TrigramModel:
    """Count all trigrams in `encoded` and write the trie. `frequencies` must come from the same texts.

    Shards are written to the shared scratch folder. The shard count grows with the corpus and does not affect scores.
    A context with expected count `n` is smoothed with `strength * (1 + n) ** growth` pseudo-counts.
    """
    spark = encoded.sparkSession
    n_shards = max(
        -(-frequencies.total // TOKENS_PER_SHARD), spark.sparkContext.defaultParallelism
    )
    model = TrigramModel(
        Folder.scratch(spark, "trie").qualified, n_shards, frequencies, strength, growth
    )

    load = F.sum("n_tokens") / TOKENS_PER_SHARD
    shard_loads = (
        encoded.select("numbers")
        .mapInArrow(model.loads, "shard bigint, n_tokens bigint")
        .groupBy("shard")
    )
    hot_shards = (
        shard_loads.agg(load.alias("load"))
        .filter(F.col("load") > HIGH_FREQUENCY_THRESHOLD)
        .orderBy(F.desc("load"), "shard")
    )

    # Write a file for every shard, so a missing file is an error and is never mistaken for an empty shard.
    all_shards = spark.range(n_shards, numPartitions=1).withColumn(
        "counted", F.lit(b"")
    )
    counts = (
        encoded.select("numbers")
        .mapInArrow(model.count, _COUNTS_SCHEMA)
        .union(all_shards)
    )
    counts = counts.join(
        F.broadcast(materialize_and_free_shuffle(hot_shards.limit(MAX_HOT_KEYS))),
        "shard",
        "left",
    )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return model.build(key, batches)

    for n_salts in (F.ceil(F.sqrt("load")), F.lit(None)):
        salted = counts.select(
            "shard", "counted", F.pmod(F.xxhash64("counted"), n_salts).alias("salt")
        )
        counts = salted.groupBy("shard", "salt").applyInArrow(
            build_shard, _COUNTS_SCHEMA
        )
    materialize_and_free_shuffle(counts)
    return model


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(
        np.maximum(np.log10(probabilities) - MIN_LOG10_PROB, 0) * STEPS_PER_DECADE
    ).astype(np.int64)


def _aggregate_scores(replies: pa.Table) -> pa.Table:
    doc_stats = pa.Table.from_struct_array(pc.list_flatten(replies["roster"]))
    doc_idx, code_sums = decode_varints(replies["sums"])[0].reshape(-1, 2).T
    log_probs = np.bincount(
        doc_idx, code_sums
    ) / STEPS_PER_DECADE + MIN_LOG10_PROB * np.asarray(doc_stats["n_tokens"])
    return doc_stats.append_column("score", pa.array(np.minimum(log_probs, 0)))
