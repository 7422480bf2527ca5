import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ienami.llm import language_model, queries, ragged, vocabulary
from ienami.llm.elias_fano import EliasFano, Level, open_trie, write_trie
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import read_rows, collect_rows

END = " "


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model."""

    def __init__(self, texts):
        self.counts = Counter()
        for context, token in (event for text in texts for event in self.events(text)):
            self.counts.update(
                (*context[start:], token) for start in range(len(context) + 1)
            )
        self.tokens = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[token,] for token in self.tokens)

    @staticmethod
    def events(text):
        tokens = [END, *words_of(text), END]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / (
                self.total + 0.5 * (len(self.tokens) + 1)
            )
        expected_count = self.total * math.prod(
            self.counts[word,] / self.total for word in context
        )
        prior_weight = 4 * (1 + expected_count) ** 0.8
        lower_order_prob = self.probability(context[1:], token)
        return (self.counts[*context, token] + prior_weight * lower_order_prob) / (
            self.counts[context] + prior_weight
        )

    def check(self, row, text):
        events = self.events(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(events),
            sum((token,) in self.counts for _, token in events),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(self.probability((), token)) for _, token in events)
        )
        exact_score = sum(math.log10(self.probability(*event)) for event in events)
        assert (
            abs(row["score"] - exact_score)
            <= len(events) * 0.5 / language_model.STEPS_PER_DECADE
        )


def train_and_score(train_docs, docs):
    vocab = vocabulary.build_vocabulary(train_docs)
    model = language_model.fit_trigram_model(
        vocabulary.encode_texts(train_docs, vocab), vocab.frequencies
    )
    return sorted(
        collect_rows(model.score(vocabulary.encode_texts(docs, vocab))),
        key=lambda row: row["doc_id"] or -1,
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_round_trips_and_finds_successors(values, targets):
    values, targets = np.sort(values), np.array(
        [*targets, *values, *(value + 1 for value in values)]
    )
    encoded = EliasFano.of(values)
    assert (encoded[np.arange(len(values))] == values).all()
    assert (encoded.successor(targets) == np.searchsorted(values, targets)).all()


@pytest.mark.parametrize("n_rows", [0, 1, 70_000])
@pytest.mark.parametrize("bits", [0, 3, 23, 40])
def test_lexicographic_argsort_handles_columns_wider_than_one_sort_key(n_rows, bits):
    rng = np.random.default_rng(bits)
    columns = rng.choice(rng.integers(0, 2**bits, 30), (3, n_rows)).astype(
        np.min_scalar_type(2**bits - 1)
    )
    assert (
        ragged.lexicographic_argsort(columns, bits) == np.lexsort(columns[::-1])
    ).all()


@pytest.mark.parametrize("lengths", [[], [0], [3, 0, 40_000, 1]])
def test_varints_of_every_width_round_trip(lengths):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, sum(lengths)) >> rng.integers(0, 64, sum(lengths))
    decoded, decoded_lengths = ragged.decode_varints(
        ragged.encode_varints(values, np.array(lengths, np.int64))
    )
    assert (decoded.tolist(), decoded_lengths.tolist()) == (values.tolist(), lengths)


def test_frequency_lookup_handles_common_and_rare_tokens():
    frequencies = vocabulary.TokenFrequencies(
        np.array([0, 2, 200_000, 300_000]), np.array([9, 2, 1, 0]), 0
    )
    assert frequencies.of(np.array([1, 2, 199_999, 200_000, 300_000])).tolist() == [
        9,
        2,
        2,
        1,
        0,
    ]


def test_stored_trie_level_is_compact_and_round_trips(tmp_path):
    rng = np.random.default_rng(9)
    keys = np.unique(rng.integers(0, 500 * 1000, 20_000))
    codes = rng.integers(0, 256, len(keys))
    path = tmp_path / "trie.arrow"
    write_trie([Level.of(*np.divmod(keys, 1000), codes, 510)], str(path))
    assert path.stat().st_size < 2.2 * len(keys)
    (level,) = open_trie(str(path))
    matched_keys, nodes = level.children(*np.divmod(np.arange(510 * 1000), 1000))
    assert (matched_keys == keys).all() and (level.codes[nodes] == codes).all()


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "", "b b a"])
    for context in [(END,), (END, "a"), ("a", "b"), ("c", "a"), ("a", "unseen")]:
        assert sum(
            model.probability(context, token) for token in [*model.tokens, "unseen"]
        ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_vocabulary_and_trie_sharding(
    spark, monkeypatch
):
    rng = random.Random(10)
    rows = [
        (doc_id, generate_text(rng, doc_id % 12, "a B c")) for doc_id in range(1, 300)
    ] + EDGE_CASE_ROWS
    rows += [
        (1000 + n, " ".join(f"w{rng.randrange(500)} hot pair" for _ in range(1000)))
        for n in range(20)
    ]
    train_rows = rows[::2]
    dfs = [
        with_conflicting_columns(documents(spark, dataset))
        for dataset in (train_rows, rows)
    ]
    scored_rows = train_and_score(*dfs)
    model = ReferenceModel(text for _, text in train_rows)
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        model.check(row, dict(rows)[row["doc_id"]])

    monkeypatch.setattr(vocabulary, "HEAD_TOKENS", 2)
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", model.total // 23)
    assert train_and_score(*dfs) == scored_rows


def test_empty_training_set_gives_zero_scores(spark):
    (row,) = train_and_score(
        documents(spark, []), documents(spark, [(1, "some words")])
    )
    assert row == {
        "doc_id": 1,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0,
        "score": 0,
    }


def test_query_excludes_held_out_fold_from_training_and_beats_unigram_baseline(
    spark, small_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    model = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    scored_rows = collect_rows(queries.language_model_scores(spark, small_dir))
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            model.total,
        )
        model.check(row, texts[row["doc_id"]])
    assert (
        sum(row["score"] - row["base_score"] for row in scored_rows if row["held_out"])
        > 0
    )
