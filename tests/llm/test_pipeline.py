import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ienami.llm import queries, words
from ienami.llm.tables import read_table
from ienami.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The texts, low-quality samples and email address are synthetic.
    rng = random.Random(14)
    texts = {
        doc_id: generate_text(rng, 120).replace(" ", " " if doc_id % 5 else " | ")
        for doc_id in range(100)
    }
    benchmark_text = generate_text(rng, 12)
    texts |= {
        101: texts[1],
        102: f"{texts[2]} kaki",
        103: f"{generate_text(rng, 80)} {benchmark_text}",
    }
    texts[104] = f"{generate_text(rng, 80)} someone@mail.example"
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(80)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = input_docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    remaining_ids, removed_by_stage = set(texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        by_id = {row["doc_id"]: row for row in collect_rows(docs)}
        removed_by_stage[name], remaining_ids = (
            remaining_ids - by_id.keys(),
            remaining_ids & by_id.keys(),
        )
    assert removed_by_stage == {
        "quality": set(range(0, 100, 5)),
        "near_duplicates": {101, 102},
        "decontamination": {103},
        "personal_data": set(),
    }
    texts[104] = texts[104].replace("someone@mail.example", "[EMAIL]")
    assert all(
        (by_id[n]["text"], by_id[n]["n_chars"]) == (texts[n], len(texts[n]))
        for n in remaining_ids
    )

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    tokens_by_doc = {
        row["doc_id"]: row["ids"]
        for row in collect_rows(corpus_pipeline.run(spark, data_dir))
    }
    assert tokens_by_doc.keys() == by_id.keys()
    assert all(
        np.frombuffer(tokens_by_doc[n], "<u4").tolist()
        == [*tokenizer.encode(texts[n]).ids, 1]
        for n in remaining_ids
    )


def test_arrow_batch_size_is_capped_without_data_loss(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    words.limit_arrow_batch_size(spark)
    docs = spark.range(300, numPartitions=1).selectExpr(
        "rpad(cast(id AS string), 100000, 'x') AS text"
    )
    batch_sizes = [
        row["size"]
        for row in collect_rows(docs.mapInArrow(get_batch_sizes, "size bigint"))
    ]
    assert sum(batch_sizes) == 30_000_000 and max(batch_sizes) <= 2 * words.CHUNK_BYTES


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.embedding_duplicates,
        queries.personal_data_report,
        queries.shard_manifest,
        queries.quality_scores,
        queries.text_duplicates,
        queries.language_model_scores,
        queries.packing_manifest,
        queries.document_languages,
        queries.contamination_report,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []
