"""Jobs that analyse inquiry memos and customer conversation transcripts."""

from pyspark.sql import DataFrame, SparkSession

from ienami.datasets import Datasets
from ienami.models import briefings, talks, topics
from ienami.sources.warehouse import Warehouse


def classify_memo_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify memos by topic with a model trained on hand-labelled memos; store predictions and holdout accuracy."""
    warehouse = Warehouse(spark, output_dir)
    classified = topics.with_topic(Datasets(spark, data_dir).inquiries)
    memo_topics = warehouse["memo_topics"].replace(
        classified.select("inquiry_id", "held_out", "topic_label", "topic")
    )
    warehouse["memo_topics_accuracy"].replace(
        topics.evaluate_holdout_accuracy(memo_topics)
    )
    return memo_topics


def extract_memo_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract income, budget, family type, life stage and desired property type from each memo."""
    return talks.with_memo_profile(Datasets(spark, data_dir).inquiries).select(
        "inquiry_id",
        "customer_id",
        "annual_income",
        "budget_max",
        "family_type",
        "life_stage",
        "desired_type",
    )


def customers_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing customer profile fields from the latest memos. Master data values always take precedence."""
    data = Datasets(spark, data_dir)
    enriched = talks.enriched_customers(data.customers, data.inquiries)
    return Warehouse(spark, output_dir)["sl_customers_enriched"].replace(enriched)


def inquiries_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each inquiry with its memo topic and conversation transcripts."""
    data = Datasets(spark, data_dir)
    enriched = talks.enrich_inquiries(
        topics.with_topic(data.inquiries), data.recordings
    )
    return Warehouse(spark, output_dir)["sl_inquiries_enriched"].replace(enriched)


def summarize_customer_talks(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Build an agent briefing for each customer with their conversation count and main preferences and concerns."""
    data = Datasets(spark, data_dir)
    return briefings.build_customer_briefings(data.inquiries, data.recordings, top)
