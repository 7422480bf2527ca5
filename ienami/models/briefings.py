"""Per-customer conversation summaries. They are purely extractive, so they cannot hallucinate content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.functions.masks import without_emails, redact_phone_numbers
from ienami.functions.text import is_not_blank, nfkc, strip
from ienami.operators.joins import skew_aware_join
from ienami.operators.ranking import top_n_per_group
from ienami.sources.folders import materialize

# Phrases that classify a sentence as a concern or a wish. Concerns take precedence when both match.
CUE_PHRASES = {
    "concerns": (
        "気にされ",
        "気になる",
        "心配",
        "不安",
        "懸念",
        "質問",
        "相談",
        "どうなりますか",
        "大丈夫",
    ),
    "wishes": ("希望", "ほしい", "欲しい", "したい", "重視", "決め手", "探して"),
}
_TITLES = {"wishes": "希望", "concerns": "懸念"}


def build_customer_briefings(
    inquiries: DataFrame, recordings: DataFrame, top_n: int
) -> DataFrame:
    """Return contact counts and dates, `wishes`, `concerns` and a `summary` per customer with a memo or transcript."""
    texts = materialize(
        _union_and_redact_texts(
            inquiries.filter(F.col("customer_id").isNotNull()), recordings
        )
    )
    contact_stats = texts.groupBy("customer_id").agg(
        F.count_if(~F.col("is_transcript")).alias("n_memos"),
        F.count_if("is_transcript").alias("n_transcripts"),
        F.min("inquiry_date").alias("first_talk_date"),
        F.max("inquiry_date").alias("last_talk_date"),
    )
    paragraphs = (
        F.when(
            F.size(kind) > 0,
            F.concat(F.lit(f"{title}: "), F.array_join(kind, "。"), F.lit("。")),
        )
        for kind, title in _TITLES.items()
    )
    return (
        contact_stats.join(_select_top_statements(texts, top_n), "customer_id", "left")
        .withColumns({kind: F.coalesce(kind, F.array()) for kind in _TITLES})
        .withColumn("summary", F.nullif(F.concat_ws("\n", *paragraphs), F.lit("")))
    )


def _union_and_redact_texts(inquiries: DataFrame, recordings: DataFrame) -> DataFrame:
    context_cols = ["customer_id", "inquiry_date"]
    inquiry_context = inquiries.select("inquiry_id", *context_cols)
    transcripts = skew_aware_join(
        recordings, inquiry_context, ["inquiry_id"], spread_by=["file_path"]
    )
    return (
        inquiries.select(
            *context_cols,
            F.col("memo").alias("text"),
            F.lit(False).alias("is_transcript"),
        )
        .union(transcripts.select(*context_cols, "transcript", F.lit(True)))
        .filter(is_not_blank(F.col("text")))
        .withColumn("text", redact_phone_numbers(without_emails(nfkc(F.col("text")))))
    )


def _select_top_statements(texts: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's `top_n` sentences of each kind, ranked by mention count and then recency."""
    sentence = F.col("sentence")
    kind = F.coalesce(
        *(
            F.when(sentence.rlike("|".join(cues)), name)
            for name, cues in CUE_PHRASES.items()
        )
    )
    statements = (
        texts.withColumn("sentence", F.explode(F.split("text", "[。!?\n]")))
        .filter(kind.isNotNull())
        .groupBy("customer_id", kind.alias("kind"), strip(sentence).alias("sentence"))
        .agg(F.count("*").alias("n_mentions"), F.max("inquiry_date").alias("last_said"))
    )
    order_by = [F.desc("n_mentions"), F.desc("last_said"), sentence]

    def collect_sentences(kind_name: str) -> Column:
        ranked_sentence = F.when(
            F.col("kind") == kind_name, F.struct("place", sentence)
        )
        return F.sort_array(F.collect_list(ranked_sentence))["sentence"].alias(
            kind_name
        )

    top_statements = top_n_per_group(
        statements, ["customer_id", "kind"], order_by, top_n, "place"
    )
    return top_statements.groupBy("customer_id").agg(*map(collect_sentences, _TITLES))
