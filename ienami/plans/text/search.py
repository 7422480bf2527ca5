"""Lexical search, semantic search and extractive question answering over document chunks."""

import math
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.functions.business import discount_rate
from ienami.functions.text import character_ngrams, nfkc
from ienami.models.documents import DOC_KINDS
from ienami.operators import vectors
from ienami.operators.embedding import DIMENSIONS
from ienami.operators.frames import union_all
from ienami.operators.joins import skew_aware_join, repartition_if_small
from ienami.operators.ranking import top_n_per_group
from ienami.sources.folders import materialize
from ienami.sources.raw import read_raw
from ienami.sources.warehouse import Warehouse
from ienami.streaming.documents import CHUNKS_TABLE, ChunkVectorIndex, DocumentIndex

# Agents' most common queries: stigmatized property disclosures, pet rules and boundary confirmation status.
STANDARD_QUESTIONS = (
    "心理的瑕疵に関する記載",
    "管理規約のペット飼育条項",
    "戸建ての境界確定状況",
)
# Questions for every property: the standard set plus flood risk and the energy efficiency and seismic grades.
PROPERTY_QUESTIONS = (
    *STANDARD_QUESTIONS,
    "ハザード情報と浸水想定区域",
    "省エネ等級と耐震等級",
)

# A passage must match this many of a question's character bigrams, or all of them if the question has fewer.
_MIN_TERMS = 2


def search_chunks(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = STANDARD_QUESTIONS,
    top: int = 10,
) -> DataFrame:
    """Return the top chunks per question and document kind, ranked by IDF-weighted character bigram overlap."""
    query_terms = [
        sorted({a + b for a, b in pairwise(unicodedata.normalize("NFKC", question))})
        for question in questions
    ]
    flags = {
        term: f"has_{i}"
        for i, term in enumerate(
            sorted({term for terms in query_terms for term in terms})
        )
    }
    text = F.col("chunk_to_embed")
    term_matches = materialize(
        Datasets(spark, data_dir).chunks.select(
            "doc_kind",
            "chunk_id",
            "property_id",
            *(text.contains(term).alias(flag) for term, flag in flags.items()),
        )
    )
    doc_frequencies = (F.count_if(flag).alias(flag) for flag in flags.values())
    counts = term_matches.agg(F.count("*").alias("n_chunks"), *doc_frequencies).first()
    weights = {
        term: F.when(F.col(flag), math.log1p(counts.n_chunks / counts[flag])).otherwise(
            0.0
        )
        for term, flag in flags.items()
        if counts[flag]
    }
    scores = F.array(
        *(
            sum((weights[term] for term in terms if term in weights), F.lit(0.0))
            for terms in query_terms
        )
    )
    scored = (
        term_matches.select(
            "doc_kind",
            "chunk_id",
            "property_id",
            F.posexplode(scores).alias("place", "score"),
        )
        .filter(F.col("score") > 0)
        .withColumn("question_no", F.col("place") + 1)
    )
    hits = top_n_per_group(
        scored,
        ["question_no", "doc_kind"],
        [F.round("score", 6).desc(), "chunk_id"],
        top,
        "hit_rank",
    )
    return hits.select(
        "question_no", "doc_kind", "hit_rank", "chunk_id", "property_id", "score"
    )


def _sync_vector_index(data: Datasets, warehouse: Warehouse) -> ChunkVectorIndex:
    if (
        data.warehouse.folder.qualified != warehouse.folder.qualified
        or not warehouse[CHUNKS_TABLE].version
    ):
        warehouse[CHUNKS_TABLE].replace(data.chunks)
        DocumentIndex(warehouse).catch_up()
    index = ChunkVectorIndex(warehouse)
    index.sync()
    return index


def embed_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a unit-length embedding for each chunk, keyed by `chunk_id`. Only new texts are embedded."""
    return (
        _sync_vector_index(Datasets(spark, data_dir), Warehouse(spark, output_dir))
        .read()
        .drop("text_hash")
    )


def search_chunks_by_meaning(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = STANDARD_QUESTIONS,
    top: int = 10,
    doc_kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Run a semantic search for each question, overall or per document kind. Reuse the stored index if one exists."""
    data = Datasets(spark, data_dir)
    index = ChunkVectorIndex(data.warehouse)
    if not index.table.version:
        index = _sync_vector_index(data, Warehouse(spark))
    return index.search(questions, top, doc_kinds)


def sync_and_report(
    warehouse: Warehouse,
    doc_texts: DataFrame,
    questions: Sequence[str] = STANDARD_QUESTIONS,
    top: int = 10,
) -> DataFrame:
    """Ingest documents into an existing vector index; report each chunk's change status and matching questions."""
    index = ChunkVectorIndex(warehouse)
    previous_version = index.table.version
    DocumentIndex(warehouse).add(doc_texts)
    hits = index.search(questions, top, DOC_KINDS)
    questions_by_chunk = hits.groupBy("chunk_id").agg(
        F.sort_array(F.collect_set("question_no")).alias("found_by")
    )
    changes = index.changes_since(previous_version).join(
        questions_by_chunk, "chunk_id", "left"
    )
    return changes.withColumn(
        "found_by", F.coalesce("found_by", F.array().cast("array<int>"))
    )


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_raw(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "vector"
    )
    return embeddings.filter(vectors.is_valid_vector(F.col("vector"), DIMENSIONS))


def vector_search(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Find the nearest neighbours of each label's centroid, both across all vectors and within that label."""
    embeddings = _read_valid_embeddings(spark, data_dir)
    centroids = (
        embeddings.filter(F.col("label").isNotNull())
        .select("label", F.posexplode("vector").alias("place", "component"))
        .groupBy("label", "place")
        .agg(F.avg("component").alias("mean"))
        .groupBy("label")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"].alias(
                "vector"
            )
        )
    )
    queries = materialize(
        centroids.filter(
            vectors.is_valid_vector(F.col("vector"), DIMENSIONS)
        ).withColumn("query_id", F.col("label"))
    )
    hits_by_scope = {
        "all": vectors.find_exact_neighbours(queries, embeddings, top),
        "label": vectors.find_filtered_neighbours(queries, embeddings, ["label"], top),
    }
    return union_all(
        hits.select(
            F.col("query_id").alias("query_label"),
            F.lit(scope).alias("scope"),
            "hit_rank",
            "vec_id",
            "similarity",
        )
        for scope, hits in hits_by_scope.items()
    )


def vector_search_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Store a vector index and find each vector's approximate nearest neighbours without an all-pairs comparison."""
    embeddings = _read_valid_embeddings(spark, data_dir)
    index = vectors.VectorIndex(Warehouse(spark, output_dir), "idx_embeddings").build(
        embeddings, max_hits=top + 1
    )
    hits = index.search(embeddings.select(F.col("vec_id").alias("query_id"), "vector"))
    non_self_hits = hits.filter(F.col("query_id") != F.col("vec_id"))
    top_hits = top_n_per_group(
        non_self_hits, ["query_id"], [F.desc("similarity"), "vec_id"], top, "hit_rank"
    )
    return top_hits.select("query_id", "hit_rank", "vec_id", "similarity")


def answer_questions(data: Datasets, questions: DataFrame) -> DataFrame:
    """Answer free-text questions (`property_id`, `question_no`, `question`) from each property's documents and data.

    Each answer quotes the passage with the highest term overlap, or states that none matched, and appends hazard
    data and sales history. Answers are extractive, so every statement can be traced to its source.
    """
    question_key = ["property_id", "question_no"]
    # Drop bigrams containing hiragana, which is mostly grammatical; content words are in kanji and katakana.
    bigrams = F.array_distinct(character_ngrams(nfkc(F.col("question")), 2))
    queries = questions.withColumn(
        "terms", F.filter(bigrams, lambda bigram: ~bigram.rlike(r"\p{IsHiragana}"))
    )
    overlap = F.size(F.filter("terms", lambda term: F.col("passage").contains(term)))
    passages = data.chunks.select(
        "property_id", "chunk_id", F.col("chunk_to_embed").alias("passage")
    )
    candidates = skew_aware_join(
        passages, queries, ["property_id"], spread_by=["chunk_id"]
    ).withColumn("shared", overlap)
    relevant = candidates.filter(
        F.col("shared")
        >= F.greatest(F.least(F.size("terms"), F.lit(_MIN_TERMS)), F.lit(1))
    )
    top_hits = top_n_per_group(
        relevant, question_key, [F.desc("shared"), "chunk_id"], 1
    )
    evidence = top_hits.select(
        *question_key,
        "chunk_id",
        (F.col("shared") / F.size("terms")).alias("match_share"),
        "passage",
    )

    sales = data.contracts.groupBy("property_id").agg(
        F.count("*").alias("n_contracts"),
        F.max_by("settled_price", F.struct("contract_date", "contract_id")).alias(
            "last_settled_price"
        ),
        F.avg(discount_rate()).alias("avg_discount_rate"),
    )
    hazards = data.rated_properties.select(
        "property_id", "hazard_type", "flood_depth_class"
    )
    property_details = hazards.join(sales, "property_id", "left")
    answer = F.concat_ws(
        "\n",
        F.concat(
            F.lit("書類: "),
            F.coalesce(
                F.replace("passage", F.lit("\n"), F.lit(" / ")),
                F.lit("該当する記載なし"),
            ),
        ),
        F.concat(F.lit("ハザード区分: "), "hazard_type"),
        F.concat(F.lit("想定浸水深: "), "flood_depth_class"),
        F.concat(
            F.lit("直近の成約価格: "),
            F.format_number("last_settled_price", 0),
            F.lit("円"),
        ),
        F.concat(
            F.lit("平均値引率: "),
            F.format_number(100 * F.col("avg_discount_rate"), 1),
            F.lit("%"),
        ),
    )
    with_evidence = questions.join(evidence, question_key, "left")
    enriched = skew_aware_join(
        with_evidence,
        property_details,
        ["property_id"],
        "left",
        spread_by=["question_no"],
    )
    return enriched.fillna({"n_contracts": 0}).withColumn("answer", answer)


def answer_property_questions(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = PROPERTY_QUESTIONS
) -> DataFrame:
    """Answer the same questions for every property that has documents, using passages, hazard data and sales."""
    data = Datasets(spark, data_dir)
    data.chunks = materialize(data.chunks)
    property_ids = repartition_if_small(
        data.chunks.select("property_id").dropna().distinct(), ["property_id"]
    )
    queries = property_ids.select(
        "property_id", F.posexplode(F.lit(list(questions))).alias("place", "question")
    )
    return answer_questions(
        data,
        queries.select(
            "property_id", (F.col("place") + 1).alias("question_no"), "question"
        ),
    )
