"""Tests for the per-task memory usage of text functions. All texts are synthetic."""

import tracemalloc
import unicodedata

import pyarrow as pa
import pytest

from ienami.functions import batches
from ienami.functions.grams import compute_ngram_buckets
from ienami.functions.text import nfkc_batch


def test_nfkc_does_not_materialise_entire_batch_as_python_strings():
    texts = pa.array(
        [f"{number}番の物件は３ＬＤＫです。" * 30 for number in range(5000)]
    )
    nfkc_batch(texts[:1])
    tracemalloc.start()
    try:
        normalised = nfkc_batch(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert normalised.to_pylist() == [
        unicodedata.normalize("NFKC", text) for text in texts.to_pylist()
    ]
    assert peak_bytes < texts.nbytes / 5


@pytest.mark.parametrize(
    "texts",
    [[], [None], ["", None, "ﾏﾝｼｮﾝ希望" * 50, "駅近", None, "予算は五千万円", ""]],
)
def test_map_in_slices_matches_full_batch_result(monkeypatch, texts):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = pa.array(texts, pa.string())
    assert batches.map_in_slices(
        lambda batch_slice: compute_ngram_buckets(batch_slice, (2, 4), 17), texts
    ) == compute_ngram_buckets(texts, (2, 4), 17)
