"""Enrich inquiries and customers with data from memos and recorded conversations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.config import APARTMENT, HOUSE
from ienami.functions.business import income_range
from ienami.functions.text import file_name, extract_first_match, nfkc
from ienami.models.documents import get_latest_versions
from ienami.sources import fetched

# Allowed values for family type and life stage in the customer master.
FAMILY_TYPES = ("単身", "夫婦のみ", "夫婦と子", "二世帯")
LIFE_STAGES = ("独身", "新婚", "ファミリー", "シニア")

PROFILE_FIELDS = [
    "income_range",
    "family_type",
    "life_stage",
    "desired_type",
    "budget_max",
]


def recordings(files: DataFrame, doc_texts: DataFrame) -> DataFrame:
    """Return one row per recording with its latest transcript and the inquiry ID parsed from its file name."""
    path = F.col("file_path")
    is_recording = path.startswith("audio/") & path.endswith(".mp3")
    inquiry_id = extract_first_match(
        file_name(path), r"\Arecording_([0-9]{1,18})\.mp3\z"
    ).cast("bigint")
    recording_files = files.filter(is_recording).select(
        path,
        inquiry_id.alias("inquiry_id"),
        F.when(inquiry_id.isNotNull(), F.format_string("IQ%06d", inquiry_id)).alias(
            "inquiry_code"
        ),
        fetched.size(files).alias("n_bytes"),
    )
    transcripts = get_latest_versions(doc_texts.filter(is_recording)).select(
        path, F.array_join("page_texts", "\n").alias("transcript")
    )
    return recording_files.join(transcripts, "file_path", "left")


def _extract_amount_after_keyword(text: Column, keyword: str) -> Column:
    """Extract the first amount in 万 (10,000 yen) closely following `keyword` in the same sentence, as yen."""
    digits = extract_first_match(
        text, f"{keyword}[^0-9。]{{0,4}}([0-9][0-9,]{{0,8}})万"
    )
    return F.replace(digits, F.lit(",")).cast("bigint") * 10_000


def with_memo_profile(inquiries: DataFrame) -> DataFrame:
    """Add the first income, budget, family type, life stage and desired property type mentioned in each memo."""
    text = F.col("_text")
    return (
        inquiries.withColumn("_text", nfkc(F.col("memo")))
        .withColumns(
            {
                "annual_income": _extract_amount_after_keyword(text, "年収"),
                "budget_max": _extract_amount_after_keyword(text, "予算"),
                "family_type": extract_first_match(text, f"({'|'.join(FAMILY_TYPES)})"),
                "life_stage": extract_first_match(text, f"({'|'.join(LIFE_STAGES)})"),
                "desired_type": extract_first_match(text, f"({HOUSE}|{APARTMENT})希望"),
            }
        )
        .drop("_text")
    )


def enriched_customers(customers: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Return customer profiles with each null field filled from the latest memo that mentions it."""
    memo_profiles = with_memo_profile(inquiries).withColumn(
        "income_range", income_range(F.col("annual_income"))
    )

    def get_latest_non_null(field: str) -> Column:
        dated_value = F.struct(
            "inquiry_date", "inquiry_id", F.col(field).alias("value")
        )
        return F.max(F.when(F.col(field).isNotNull(), dated_value))["value"].alias(
            f"memo_{field}"
        )

    latest_memo_values = memo_profiles.groupBy("customer_id").agg(
        *map(get_latest_non_null, PROFILE_FIELDS)
    )
    fill_flags = [
        (F.col(field).isNull() & F.col(f"memo_{field}").isNotNull()).cast("int")
        for field in PROFILE_FIELDS
    ]
    return customers.join(latest_memo_values, "customer_id", "left").select(
        "customer_id",
        *(F.coalesce(field, f"memo_{field}").alias(field) for field in PROFILE_FIELDS),
        sum(fill_flags).alias("n_filled"),
    )


def enrich_inquiries(
    inquiries_with_topic: DataFrame, recordings_df: DataFrame
) -> DataFrame:
    """Return each inquiry with its topic, recording count and transcripts concatenated in file path order."""
    sorted_transcripts = F.sort_array(
        F.collect_list(
            F.when(F.col("transcript").isNotNull(), F.struct("file_path", "transcript"))
        )
    )
    recordings_by_inquiry = (
        recordings_df.filter(F.col("inquiry_id").isNotNull())
        .groupBy("inquiry_id")
        .agg(
            F.count("*").alias("n_recordings"),
            F.when(
                F.count("transcript") > 0,
                F.array_join(sorted_transcripts["transcript"], "\n"),
            ).alias("transcript"),
        )
    )
    return inquiries_with_topic.join(
        recordings_by_inquiry, "inquiry_id", "left"
    ).select(
        *(
            "inquiry_id",
            "customer_id",
            "office_id",
            "property_id",
            "funnel_stage",
            "topic",
        ),
        F.coalesce("n_recordings", F.lit(0)).alias("n_recordings"),
        "transcript",
    )
