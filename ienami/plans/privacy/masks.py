"""Role-based PII masking and redaction. The `mask_*` jobs return one row per record and role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ienami.datasets import Datasets
from ienami.functions import masks
from ienami.functions.text import nfkc
from ienami.models import masking
from ienami.sources.warehouse import Warehouse


def mask_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask customer names and all but the last four digits of phone numbers for analysts and viewers."""
    return masking.masked_customers(Datasets(spark, data_dir).customers)


def mask_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask property block numbers and raw coordinates for analysts and viewers."""
    return masking.masked_properties(Datasets(spark, data_dir).properties)


def mask_property_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return exact coordinates for admins, hex cell centres for analysts and one point per municipality for viewers."""
    positions_df = Datasets(spark, data_dir).coarse_positions
    return masking.masked_locations(
        Warehouse(spark, output_dir)["sl_property_positions"].replace(positions_df)
    )


def redact_memo_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact and count email addresses, then phone numbers, in inquiry memos so the memos can be shared."""
    return (
        Datasets(spark, data_dir)
        .inquiries.withColumn("text", nfkc(F.col("memo")))
        .withColumn("without_emails", masks.without_emails(F.col("text")))
        .select(
            "inquiry_id",
            masks.redact_phone_numbers(F.col("without_emails")).alias("redacted_memo"),
            F.coalesce(
                F.regexp_count("text", F.lit(masks.EMAIL_PATTERN)), F.lit(0)
            ).alias("n_emails"),
            F.coalesce(
                F.regexp_count("without_emails", F.lit(masks.PHONE_PATTERN)), F.lit(0)
            ).alias("n_phones"),
        )
    )
