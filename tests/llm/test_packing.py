import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ienami.llm import packing, queries, tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def test_differencing_matches_known_partitions():
    # Greedy largest-first assignment would give 17 and 13 in the first case.
    for n_bins, expected in ((2, [14, 16]), (3, [8, 11, 11])):
        assert (
            sorted(
                np.bincount(
                    packing.partition_by_differencing([8, 7, 6, 5, 4], n_bins),
                    [8, 7, 6, 5, 4],
                )
            )
            == expected
        )


def test_bin_count_increases_on_overflow():
    assert packing.pack_into_bins([8, 7, 6, 5, 4], 16).max() == 1
    assert packing.pack_into_bins([8, 7, 6, 5, 4], 15).max() == 2


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_no_bin_is_empty_or_over_capacity(sizes):
    assert all(
        0 < load <= 50 for load in np.bincount(packing.pack_into_bins(sizes, 50), sizes)
    )


def test_word_encoder_matches_full_text_tokenization(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2000)
    rng = random.Random(11)
    fragments = [
        *map(chr, range(256)),
        *"İΣς́　 日😀",
        "<|endoftext|>",
        "'s",
        "'ll",
        *["a", "The", " ", "."] * 40,
    ]
    encoder = tokens.WordEncoder(tokenizer_file.read_text(encoding="utf-8"))
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(500)
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == reference_token_ids(tokenizer_file, texts)


def test_manifest_covers_every_token_once_with_little_padding(
    spark, medium_dir, tokenizer_file
):
    docs = read_rows(medium_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*ids, 1]
        for row, ids in zip(
            docs, reference_token_ids(tokenizer_file, [d["text"] for d in docs])
        )
    }
    manifest_df = queries.packing_manifest(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(manifest_df)
    chunks = collect_rows(manifest_df)
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        doc_tokens = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            doc_offsets[chunk["doc_id"]],
            len(doc_tokens),
        )
        doc_offsets[chunk["doc_id"]] += chunk["length"]
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(doc_tokens[chunk["start"] : doc_offsets[chunk["doc_id"]]], "<u4")
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_offsets == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.96 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_padded_sequences(spark, tokenizer_file):
    byte_bpe_file = tokenizer_file.with_name("byte_bpe_50k.json")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    chunks_df = packing.pack_documents(
        docs, byte_bpe_file, end_id=7, capacity=100
    ).cache()
    sequences = {}
    for row in collect_rows(packing.assemble_sequences(chunks_df, 100, pad_id=9)):
        sequences[row["sequence_id"]] = ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids[row["n_tokens"] :] == (
            [] if row["n_tokens"].bit_count() == 1 else [9] * (100 - row["n_tokens"])
        )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(collect_rows(chunks_df), key=lambda chunk: chunk["start"]):
        actual[chunk["doc_id"]] += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ]
    for (doc_id, _), ids in zip(
        EDGE_CASE_ROWS,
        reference_token_ids(byte_bpe_file, [text for _, text in EDGE_CASE_ROWS]),
    ):
        expected[doc_id] += [*ids, 7]
    assert actual == expected
    chunks_df.unpersist()


def test_documents_are_split_further_only_to_avoid_excess_padding(
    spark, tokenizer_file
):
    def pack_uniform_docs(n_words):
        docs = documents(spark, [(doc_id, "a " * n_words) for doc_id in range(300)])
        return collect_rows(
            packing.pack_documents(docs, tokenizer_file, end_id=1, capacity=100)
        )

    assert len(pack_uniform_docs(49)) == 300
    chunks = pack_uniform_docs(54)
    sequence_lengths = Counter()
    for chunk in chunks:
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert {(chunk["start"], chunk["length"]) for chunk in chunks} == {(0, 50), (50, 5)}
    assert list(sequence_lengths.values()) == [100] * 165
