"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus table directory. All but the last preserve
the input columns. Null, empty and duplicate rows are handled as documented by each operator, and empty input yields
empty output. Stages that run Python code limit the session's Arrow batch size and do not restore it afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.llm.decontamination import drop_contaminated
from ienami.llm.jaccard import drop_near_duplicates
from ienami.llm.pii import redact_pii
from ienami.llm.queries import MIN_QUALITY, quality_classifier, pack_training_documents
from ienami.llm.tables import (
    repartition_if_small,
    read_table,
    materialize_and_free_shuffle,
)
from ienami.llm.words import limit_arrow_batch_size


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    limit_arrow_batch_size(spark)
    return docs.filter(quality_classifier(spark, sf_dir).probability() >= MIN_QUALITY)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping the lowest id per connected component."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute `n_chars` if the column exists."""
    limit_arrow_batch_size(spark)
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with their ids, into 2048-token sequences."""
    limit_arrow_batch_size(spark)
    return pack_training_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared scratch directory."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
