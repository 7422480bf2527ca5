"""Tests for memo processing, documents and search. All memos, contact details and documents are synthetic."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ienami.models import topics as topic_model
from ienami.models.talks import PROFILE_FIELDS
from ienami.operators.embedding import TextEmbedder
from ienami.plans.privacy.masks import redact_memo_contacts
from ienami.plans.reports.proposals import propose_listings
from ienami.plans.text import memos, search
from ienami.sources.raw import SCHEMAS
from ienami.sources.warehouse import Warehouse
from ienami.streaming.documents import ChunkVectorIndex, DocumentIndex
from ienami.workflows.document_index import document_index_sync
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    collect_as_map,
    raw_table,
    collect_rows,
    specified,
    write_tables,
)


def test_redacts_contacts_and_preserves_other_numbers(spark, tmp_path):
    cases = {
        None: (None, 0, 0),
        "０９０－００００－００００へ": ("[PHONE]へ", 0, 1),
        "0300000000@example.com.です": ("[EMAIL]です", 1, 0),
        "a@b_c@d": ("[EMAIL][EMAIL]", 2, 0),
        "03-0000-0000- 0000000000": ("[PHONE] [PHONE]", 0, 2),
        "000000000 000000000000 -0300000000 10300000000 @x": (
            "000000000 000000000000 -0300000000 10300000000 @x",
            0,
            0,
        ),
        "x" * 300_000 + " a@b": ("x" * 300_000 + " [EMAIL]", 1, 0),
    }
    data_dir = write_tables(
        tmp_path,
        raw_inquiries=[{"inquiry_id": n, "memo": memo} for n, memo in enumerate(cases)],
    )
    assert [
        tuple(row)[1:]
        for row in sorted(redact_memo_contacts(spark, data_dir).collect())
    ] == list(cases.values())


def test_memo_profiles_match_brute_force(spark, rough_dir):
    inquiries = specified("silver_inquiries", rough_dir)
    expected = [
        {"inquiry_id": row["inquiry_id"], **brute_force.parse_memo_profile(row["memo"])}
        for row in inquiries
    ]
    assert_same_rows(memos.extract_memo_profiles(spark, rough_dir), expected)


def test_null_profile_fields_are_filled_from_latest_memo_value(spark, rough_dir):
    bands = {
        4e6: "400万円未満",
        7e6: "400万円以上700万円未満",
        1e7: "700万円以上1000万円未満",
        math.inf: "1000万円以上",
    }
    memo_profiles = defaultdict(dict)
    for row in sorted(
        specified("silver_inquiries", rough_dir),
        key=itemgetter("inquiry_date", "inquiry_id"),
    ):
        parsed = {
            field: value
            for field, value in brute_force.parse_memo_profile(row["memo"]).items()
            if value is not None
        }
        if "annual_income" in parsed:
            parsed["income_range"] = next(
                band for upper, band in bands.items() if parsed["annual_income"] < upper
            )
        memo_profiles[row["customer_id"]] |= parsed

    expected = []
    for customer in specified("silver_customers", rough_dir):
        profile = {name: customer[name] for name in ("customer_id", *PROFILE_FIELDS)}
        filled = {
            field: value
            for field, value in memo_profiles[customer["customer_id"]].items()
            if profile.get(field, 0) is None
        }
        expected.append(profile | filled | {"n_filled": len(filled)})
    assert_same_rows(memos.customers_enriched(spark, rough_dir), expected)


def test_topic_classifier_meets_holdout_accuracy_threshold(spark, medium_dir, tmp_path):
    predictions = collect_rows(
        memos.classify_memo_topics(spark, medium_dir, str(tmp_path))
    )
    texts = {
        row["inquiry_id"]: brute_force.nfkc(row["memo"] or "")
        for row in specified("silver_inquiries", medium_dir)
    }
    assert all(
        (row["topic"] is None) == (not texts[row["inquiry_id"]].strip())
        for row in predictions
    )
    assert len(
        {(texts[row["inquiry_id"]], row["topic"]) for row in predictions}
    ) == len(set(texts.values()))

    accuracy = fmean(
        r["topic"] == r["topic_label"]
        for r in predictions
        if r["held_out"] and r["topic"] and r["topic_label"]
    )
    assert accuracy >= 0.88
    assert Warehouse(spark, tmp_path)[
        "memo_topics_accuracy"
    ].read().first().accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("labelled_id, topic", [(5, None), (6, "価格交渉")])
def test_holdout_labels_are_excluded_from_training(spark, tmp_path, labelled_id, topic):
    rows = [
        {"inquiry_id": labelled_id, "memo": "値", "topic_label": "価格交渉"},
        {"inquiry_id": 1, "memo": "値引き"},
    ]
    predictions_df = memos.classify_memo_topics(
        spark, write_tables(tmp_path, raw_inquiries=rows)
    )
    assert collect_as_map(predictions_df, "inquiry_id", "topic") == {
        1: topic,
        labelled_id: topic,
    }


@pytest.fixture
def talks_dir(tmp_path):
    transcripts = {
        "b2/recording_1": ["二回目。浸水が心配です"],
        "b10/recording_01": ["一回目"],
        "b1/recording_2": None,
    }
    return write_tables(
        tmp_path,
        raw_inquiries=[
            {
                "inquiry_id": 1,
                "customer_id": 7,
                "memo": "雑談。戸建希望。090-0000-0000に連絡がほしい",
            },
            {"inquiry_id": 2, "customer_id": 7, "memo": "戸建希望！"},
            {"inquiry_id": 3, "customer_id": 8, "memo": "雑談"},
        ],
        source_files=[
            {"file_path": f"audio/{name}.mp3", "file_bytes": b""}
            for name in transcripts
        ],
        doc_texts=[
            {"file_path": f"audio/{name}.mp3", "page_texts": pages}
            for name, pages in transcripts.items()
        ],
    )


def test_inquiry_transcripts_are_concatenated_in_file_order(spark, talks_dir):
    actual = sorted(memos.inquiries_enriched(spark, talks_dir).collect())
    assert [tuple(row)[-2:] for row in actual] == [
        (2, "一回目\n二回目。浸水が心配です"),
        (1, None),
        (0, None),
    ]


def test_summaries_extract_preferences_and_concerns_and_redact_contacts(
    spark, talks_dir
):
    with_summary, without_summary = sorted(
        memos.summarize_customer_talks(spark, talks_dir).collect()
    )
    assert (with_summary.n_memos, with_summary.n_transcripts) == (2, 2)
    assert (
        with_summary.summary
        == "希望: 戸建希望。[PHONE]に連絡がほしい。\n懸念: 浸水が心配です。"
    )
    assert (without_summary.wishes, without_summary.summary) == ([], None)


def test_streaming_index_contains_chunks_of_latest_document_versions(
    spark, rough_dir, tmp_path
):
    expected = list(brute_force.chunks(rough_dir))
    counts_df = document_index_sync(spark, rough_dir, str(tmp_path))
    assert collect_as_map(counts_df, "file_path", "n_chunks") == Counter(
        chunk["file_path"] for chunk in expected
    )
    assert_same_rows(DocumentIndex(Warehouse(spark, tmp_path)).chunks(), expected)


def test_empty_version_deletes_chunks_and_stale_version_is_ignored(spark):
    index = DocumentIndex(Warehouse(spark))
    for days, pages, n_chunks in [
        (1, ["題\n文\n■\n文"], 2),
        (2, ["題\n文"], 1),
        (4, None, 0),
        (3, ["題\n文"], 0),
    ]:
        doc_version = {
            "file_path": "pdf/a.pdf",
            "updated_at": NOON + timedelta(days),
            "page_texts": pages,
        }
        index.add(
            spark.createDataFrame(
                raw_table("doc_texts", [doc_version]), SCHEMAS["doc_texts"]
            )
        )
        assert index.chunks().count() == n_chunks


def test_lexical_search_matches_brute_force(spark, rough_dir):
    chunks = list(brute_force.chunks(rough_dir))
    expected = []
    for question_no, question in enumerate(search.STANDARD_QUESTIONS, 1):
        scores_by_kind = defaultdict(Counter)
        for term in set(map("".join, pairwise(question))):
            matches = [chunk for chunk in chunks if term in chunk["chunk_to_embed"]]
            for chunk in matches:
                scores_by_kind[chunk["doc_kind"]][chunk["chunk_id"]] += math.log(
                    1 + len(chunks) / len(matches)
                )
        for kind, scores in scores_by_kind.items():
            top_hits = sorted(
                scores, key=lambda chunk_id: (-round(scores[chunk_id], 6), chunk_id)
            )[:10]
            expected += [
                {
                    "question_no": question_no,
                    "doc_kind": kind,
                    "hit_rank": rank,
                    "chunk_id": hit,
                    "score": scores[hit],
                }
                for rank, hit in enumerate(top_hits, 1)
            ]
    assert_same_rows(search.search_chunks(spark, rough_dir), expected)


def test_search_normalises_half_width_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        doc_texts=[
            {"file_path": "pdf/a.pdf", "page_texts": ["題\nペット可\n■\n庭付き"]}
        ],
    )
    assert collect_as_map(
        search.search_chunks(spark, data_dir, ["ﾍﾟｯﾄ"]), "hit_rank", "chunk_id"
    ) == {1: "pdf/a.pdf#0#0"}


def test_semantic_search_returns_relevant_sections(spark, medium_dir, tmp_path):
    headings = {
        chunk["chunk_id"]: chunk["heading"] for chunk in brute_force.chunks(medium_dir)
    }
    vectors = collect_as_map(
        search.embed_chunks(spark, medium_dir, str(tmp_path)), "chunk_id", "embedding"
    )
    assert vectors.keys() == headings.keys()
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1, atol=1e-5)

    topics = {1: "心理的瑕疵", 2: "管理規約", 3: "境界"}
    hits = search.search_chunks_by_meaning(spark, str(tmp_path)).collect()
    assert len(hits) == 30
    assert all(topics[hit.question_no] in headings[hit.chunk_id] for hit in hits)


def test_answers_combine_passages_and_facts_for_same_property(spark, tmp_path):
    texts = {
        1: "題\n第1条 境界\n境界は確定しています。\n第2条 設備\n物置があります。",
        2: "題\n物置があります。",
    }
    data_dir = write_tables(
        tmp_path,
        doc_texts=[
            {"file_path": f"pdf/{n}.pdf", "property_id": n, "page_texts": [text]}
            for n, text in texts.items()
        ],
        raw_properties=[{"property_id": 1}],
        raw_contracts=[{"contract_id": 1, "property_id": 1, "discount_amount": 1000}],
    )
    assert collect_as_map(
        search.answer_property_questions(spark, data_dir, ["境界は確定済み？"]),
        "property_id",
        "answer",
    ) == {
        1: "書類: 第1条 境界 / 境界は確定しています。\nハザード区分: ハザードなし\n直近の成約価格: 4,000円\n平均値引率: 20.0%",
        2: "書類: 該当する記載なし",
    }


def test_standard_question_answers_meet_precision_and_recall_threshold(
    spark, medium_dir
):
    topics = {1: "心理的瑕疵", 2: "管理規約", 3: "境界", 4: "ハザード", 5: "住宅性能"}
    answerable = {
        (chunk["property_id"], question_no)
        for chunk in brute_force.chunks(medium_dir)
        for question_no, topic in topics.items()
        if topic in chunk["heading"] and chunk["property_id"] is not None
    }
    answered = (
        search.answer_property_questions(spark, medium_dir)
        .dropna(subset=["passage"])
        .collect()
    )
    correct = [
        row
        for row in answered
        if topics[row.question_no] in row.passage.partition("\n")[0]
    ]
    assert len(correct) >= 0.95 * max(len(answered), len(answerable))


def test_topic_classifier_trains_many_classes_in_bounded_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topic_model, "WEIGHTS_PER_PASS", 1200)
    rows = [
        {"inquiry_id": 5 * n + 1, "memo": chr(0x4E00 + n) * 8, "topic_label": f"t{n}"}
        for n in range(1001)
    ]
    predictions_df = memos.classify_memo_topics(
        spark, write_tables(tmp_path, raw_inquiries=rows)
    )
    assert collect_as_map(predictions_df, "inquiry_id", "topic") == {
        row["inquiry_id"]: row["topic_label"] for row in rows
    }


def test_sync_embeds_incrementally_and_filters_doc_kind_before_ranking(
    spark, monkeypatch
):
    def make_docs_df(days, texts):
        metadata = {"property_id": days, "updated_at": NOON + timedelta(days)}
        rows = [
            metadata | {"file_path": f"pdf/{name}", "page_texts": [text]}
            for name, text in texts.items()
        ]
        return spark.createDataFrame(raw_table("doc_texts", rows), SCHEMAS["doc_texts"])

    warehouse = Warehouse(spark)
    index = ChunkVectorIndex(warehouse)
    embed = TextEmbedder.embed
    DocumentIndex(warehouse).add(
        make_docs_df(
            1,
            {
                "jyusetsu_1": "題\nペット可\n■庭\n広い\n■車\n二台",
                "pamphlet_1": "題\n駅前",
            },
        )
    )
    index.sync()
    # Scale new embeddings to an L2 norm of 2 to distinguish them from reused ones.
    monkeypatch.setattr(
        TextEmbedder, "embed", lambda *args: F.transform(embed(*args), lambda x: x + x)
    )
    revised_df = make_docs_df(
        2, {"jyusetsu_1": "題\nペット可\n■庭\n狭い", "jyusetsu_2": "題\n新築"}
    )
    report = collect_rows(
        search.sync_and_report(warehouse, revised_df, ["ペット"], top=1)
    )
    norms = [
        row["embedding"] and round(math.hypot(*row["embedding"])) for row in report
    ]
    assert {
        row["chunk_id"]: (row["change_type"], norm, row["found_by"])
        for row, norm in zip(report, norms)
    } == {
        "pdf/jyusetsu_1#0#0": ("kept", 1, [1]),
        "pdf/jyusetsu_1#1#0": ("changed", 2, []),
        "pdf/jyusetsu_1#2#0": ("deleted", None, []),
        "pdf/jyusetsu_2#0#0": ("added", 2, []),
        "pdf/pamphlet_1#0#0": ("kept", 1, [1]),
    }
    assert (
        collect_as_map(index.read(), "chunk_id", "property_id")["pdf/jyusetsu_1#0#0"]
        == 2
    )
    previous_version = index.table.version
    DocumentIndex(warehouse).add(revised_df)
    assert index.table.changes(previous_version, index.table.version).isEmpty()


def test_proposes_highest_priced_unseen_listings_within_budget(
    spark, rough_dir, at_either_size
):
    inquiries = specified("silver_inquiries", rough_dir)
    active_customer_ids = {
        row["customer_id"] for row in inquiries if row["status"] == "オープン"
    }
    seen = {(row["customer_id"], row["property_id"]) for row in inquiries}
    areas = {
        row["customer_id"]: row["residence_area"]
        for row in specified("silver_customers", rough_dir)
    }
    hazards = {
        row["property_id"]: row["hazard_type"]
        for row in specified("property_hazards", rough_dir)
    }
    listings_by_market = defaultdict(list)
    expected = []
    for listing in specified("silver_properties", rough_dir):
        if listing["status"] == "売出中" and None not in (
            market := (listing["area_code"], listing["property_type"])
        ):
            listings_by_market[market].append(
                (-listing["listing_price"], listing["property_id"])
            )
    for profile in collect_rows(memos.customers_enriched(spark, rough_dir)):
        customer_id = profile["customer_id"]
        if customer_id in active_customer_ids and profile["budget_max"] is not None:
            candidates = sorted(
                listings_by_market[areas[customer_id], profile["desired_type"]]
            )
            eligible_ids = [
                property_id
                for neg_price, property_id in candidates
                if -neg_price <= profile["budget_max"]
                and (customer_id, property_id) not in seen
            ]
            expected += [
                {
                    "customer_id": customer_id,
                    "proposal_rank": rank,
                    "property_id": property_id,
                    "hazard_type": hazards[property_id],
                }
                for rank, property_id in enumerate(eligible_ids[:3], 1)
            ]
    assert expected
    assert_same_rows(propose_listings(spark, rough_dir), expected)
