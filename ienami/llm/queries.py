"""Queries that run the operators on a data directory's corpus tables, with production settings and compact output."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.llm.decontamination import find_contamination
from ienami.llm.jaccard import cluster_near_duplicates
from ienami.llm.language_id import fit_language_identifier
from ienami.llm.language_model import fit_trigram_model
from ienami.llm.packing import pack_documents
from ienami.llm.pii import detect_pii
from ienami.llm.quality import QualityClassifier, fit_quality_classifier
from ienami.llm.semantic_dedup import find_similar_vectors
from ienami.llm.sharding import interleave_into_shards
from ienami.llm.tables import assign_fold, repartition_if_small, read_table
from ienami.llm.toxicity import SEED_WORDS, fit_toxicity_chain
from ienami.llm.vocabulary import build_vocabulary, encode_texts

MIN_QUALITY = 0.3
NUM_SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_BYTES = 16
BASE_PII_KINDS = ("email", "ip", "card", "phone")
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity based on the insult and contempt categories."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    scored = fit_toxicity_chain(docs, labels, seed_words=SEED_WORDS).score(
        _read_texts(spark, data_dir)
    )
    category_scores = (
        F.col("categories")[name].alias(f"{name}_score") for name in SEED_WORDS
    )
    return scored.select(
        "doc_id", "score", "toxic", *category_scores, _is_holdout_fold(0)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and flag one per cluster to keep."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and locations for each document.

    `spans` lists all matches as kind:start:end. `base_sha256` is the digest of that list for the four base PII types.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards with balanced row counts, stratified by source."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return interleave_into_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier, holding out fold 0."""
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. `predicted` is 1 when the score is at least `MIN_QUALITY`."""
    scored = quality_classifier(spark, data_dir).score(_read_texts(spark, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", _is_holdout_fold(0), "score", predicted.alias("predicted")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(_read_texts(spark, data_dir), width=3, threshold=0.9)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with fold 1 held out."""
    docs = _read_texts(spark, data_dir)
    vocabulary = build_vocabulary(docs.filter(~_is_holdout_fold(1)))
    encoded = encode_texts(docs, vocabulary)
    model = fit_trigram_model(
        encoded.filter(~_is_holdout_fold(1)), vocabulary.frequencies
    )
    train_tokens = (
        F.lit(vocabulary.frequencies.total).cast("long").alias("train_tokens")
    )
    return model.score(encoded).select(
        "doc_id",
        _is_holdout_fold(1),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(
        docs, tokenizer_file, end_id=EOS_TOKEN_ID, capacity=2048, word_by_word=True
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return the sequence id and offset of each document chunk."""
    return pack_training_documents(_read_texts(spark, data_dir), tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans using a model trained with fold 0 held out."""
    identifier = fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~_is_holdout_fold(0))
    )
    return identifier.label(_read_texts(spark, data_dir)).select(
        "doc_id", _is_holdout_fold(0), "lang_pred", "score", "spans"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap as counts of matched words and benchmark items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_holdout_fold(0))


def _is_holdout_fold(fold: int) -> Column:
    return assign_fold().eqNullSafe(fold).alias("held_out")
