import random
from collections import Counter

from ienami.llm import queries, statements
from ienami.llm.decontamination import (
    redact_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from ienami.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    run_reference_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEMS = [
    (10, "One two three, four!"),
    (9, "three four five"),
    (3, "Émile"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
CONTAMINATION_CASES = {
    "ONE two-three four five. Six": "[…]. Six",
    "  émile, Émile; two three four and one two": "  émile, […] and one two",
    "a one two three b\nthree four five": "a […] b\n[…]",
    "it has no_id.": "it has […].",
}


def benchmark(spark):
    return with_conflicting_columns(
        create_literal_df(
            spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS, "item_id bigint, text string"
        )
    )


def test_contamination_report_matches_reference_sql(spark, medium_dir):
    report_df = queries.contamination_report(spark, medium_dir)
    assert not any(
        node in get_executed_plan(report_df)
        for node in ("Python", "Arrow", "Pandas", "SortMergeJoin")
    )
    expected = run_reference_sql(statements.CONTAMINATION_REPORT_SQL, medium_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(report_df, expected)


def test_overlapping_ngrams_of_varying_length_match_reference_sql(spark, tmp_path):
    rng = random.Random(6)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(length)
        )

    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, make_text(doc_id % 60) if doc_id else None, None, None, None)
            for doc_id in range(300)
        ],
        benchmark=[
            (i % 25, make_text(length))
            for i, length in enumerate([0, 4, 5, 7, 9, 10, 11, 40] * 4)
        ],
    )
    assert_same_rows(
        queries.contamination_report(spark, data_dir),
        run_reference_sql(statements.CONTAMINATION_REPORT_SQL, data_dir),
    )


def test_results_are_unchanged_when_benchmark_exceeds_broadcast_limit(spark):
    docs = documents(spark, enumerate(CONTAMINATION_CASES))
    baseline = collect_rows(
        find_contamination(docs, benchmark(spark), 3).orderBy("doc_id")
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in baseline] == [
        (6, 5, ["10", "9"]),
        (8, 4, ["10", "3"]),
        (8, 6, ["10", "9"]),
        (4, 2, []),
    ]
    assert_same_rows(
        find_contamination(docs, benchmark(spark), 3, max_broadcast_bytes=300), baseline
    )


def test_matches_from_duplicate_rows_are_aggregated_before_shuffle(spark):
    docs = documents(spark, [(1, "one two three four")] * 900 + [(2, "clean")])
    result_df = find_contamination(docs, benchmark(spark), 3)
    assert (
        "HashAggregate"
        in get_executed_plan(result_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert sorted((row["doc_id"], row["n_hit"]) for row in collect_rows(result_df)) == [
        (1, 4),
        (2, 0),
    ]


def test_drop_and_redact_remove_contamination_and_preserve_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(CONTAMINATION_CASES),
                (None, "Émile"),
                (909, "Émile"),
                *EDGE_CASE_ROWS,
            ],
        )
    )

    def collect_row_counts(df):
        assert df.columns == docs.columns
        return Counter((row["doc_id"], row["text"]) for row in collect_rows(df))

    assert collect_row_counts(drop_contaminated(docs, benchmark(spark), 3)) == Counter(
        EDGE_CASE_ROWS
    )
    redacted_rows = [
        *enumerate(CONTAMINATION_CASES.values()),
        (None, "[…]"),
        (909, "[…]"),
        *EDGE_CASE_ROWS,
    ]
    assert collect_row_counts(
        redact_contaminated_spans(docs, benchmark(spark), 3)
    ) == Counter(redacted_rows)
    assert drop_contaminated(docs, benchmark(spark).limit(0)).count() == len(
        redacted_rows
    )
