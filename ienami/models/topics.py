"""Memo topic classification, trained on memos manually labelled by staff.

Naive Bayes over character n-grams needs no Japanese tokenizer and is robust to occasional label noise.
Training is a single aggregation into a sparse count table with one row per observed topic and n-gram bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.functions.batches import map_in_slices
from ienami.functions.business import is_holdout
from ienami.functions.grams import compute_ngram_buckets, hashed_ngrams
from ienami.functions.text import is_not_blank
from ienami.operators.joins import repartition_if_small
from ienami.sources.folders import materialize

# Approximate number of weights to broadcast per scoring pass. Topics are split across as many passes as needed.
WEIGHTS_PER_PASS = 2_000_000

_NGRAM_LENGTHS = (2, 4, 6)
_HASH_BITS = 17
_SMOOTHING = 0.5
_PREDICTION_SCHEMA = "struct<cost: double, topic: string>"


def with_topic(inquiries: DataFrame) -> DataFrame:
    """Add `held_out` and the predicted `topic`, which is null if the memo is blank or there is no training data."""
    memo = F.col("memo")
    inquiries = inquiries.withColumn("held_out", is_holdout("inquiry_id"))
    labelled_df = inquiries.filter(
        ~F.col("held_out") & F.col("topic_label").isNotNull() & is_not_blank(memo)
    )
    train_df = materialize(labelled_df.select("topic_label", memo))
    bucket = F.explode(hashed_ngrams(memo, _NGRAM_LENGTHS, _HASH_BITS)).alias("bucket")
    ngrams = repartition_if_small(train_df, ["memo"]).select("topic_label", bucket)
    counts = materialize(ngrams.groupBy("topic_label", "bucket").count())

    # Out-of-vocabulary n-grams carry no signal, so exclude them from both the weights and the smoothing.
    topics_per_bucket = counts.groupBy("bucket").count().toArrow()
    vocab_mask = (
        np.bincount(topics_per_bucket["bucket"].to_numpy(), minlength=2**_HASH_BITS) > 0
    )
    n_passes = int(topics_per_bucket["count"].to_numpy().sum()) // WEIGHTS_PER_PASS + 1

    inquiries = inquiries.withColumn("_best", F.lit(None).cast(_PREDICTION_SCHEMA))
    for pass_idx in range(n_passes):
        in_pass = F.pmod(F.xxhash64("topic_label"), F.lit(n_passes)) == pass_idx
        prediction = _predict_topic(
            train_df.filter(in_pass), counts.filter(in_pass), vocab_mask, memo
        )
        inquiries = (materialize(inquiries) if pass_idx else inquiries).withColumn(
            "_best", F.least("_best", prediction)
        )
    return inquiries.withColumn(
        "topic", F.when(is_not_blank(memo), F.col("_best.topic"))
    ).drop("_best")


def _predict_topic(
    train_df: DataFrame, counts: DataFrame, vocab_mask: np.ndarray, memo: Column
) -> Column:
    """Return the most likely topic in `train_df` and its negative log-probability, breaking ties by topic name."""
    memos_per_topic = sorted(
        map(tuple, train_df.groupBy("topic_label").count().collect())
    )
    if not memos_per_topic:
        return F.lit(None).cast(_PREDICTION_SCHEMA)
    grouped_counts = (
        counts.toArrow()
        .group_by("topic_label")
        .aggregate([("bucket", "list"), ("count", "list")])
    )
    counts_by_topic = {
        topic.as_py(): [scalar.values.to_numpy() for scalar in lists]
        for topic, *lists in zip(*grouped_counts.columns)
    }
    weights = {
        topic: (topic_buckets, np.log1p(freqs / _SMOOTHING), freqs.sum())
        for topic, (topic_buckets, freqs) in counts_by_topic.items()
    }
    broadcast_weights = train_df.sparkSession.sparkContext.broadcast(weights)
    total_smoothing = _SMOOTHING * max(vocab_mask.sum(), 1)

    def predict_slice(memos: pa.Array) -> pa.Array:
        ngrams = compute_ngram_buckets(memos, _NGRAM_LENGTHS, _HASH_BITS)
        memo_idx = ngrams.value_parent_indices().to_numpy()
        buckets = ngrams.flatten().to_numpy()
        n_in_vocab = np.bincount(memo_idx, vocab_mask[buckets], len(memos))
        dense_weights = np.zeros(len(vocab_mask))
        min_cost = np.full(len(memos), np.inf)
        best_idx = np.zeros(len(memos), int)
        for topic_idx, (topic, n_memos) in enumerate(memos_per_topic):
            topic_buckets, topic_weights, n_ngrams = broadcast_weights.value.get(
                topic, ([], [], 0)
            )
            dense_weights[topic_buckets] = topic_weights
            cost = n_in_vocab * np.log(
                (n_ngrams + total_smoothing) / _SMOOTHING
            ) - np.log(n_memos)
            cost -= np.bincount(memo_idx, dense_weights[buckets], len(memos))
            dense_weights[topic_buckets] = 0
            best_idx[cost < min_cost], min_cost = topic_idx, np.minimum(cost, min_cost)
        predicted_topics = pa.array([topic for topic, _ in memos_per_topic]).take(
            best_idx
        )
        return pa.StructArray.from_arrays(
            [min_cost, predicted_topics], ["cost", "topic"]
        )

    def predict_batch(memos: pa.Array) -> pa.Array:
        return map_in_slices(predict_slice, memos)

    return F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)(memo)


def evaluate_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of holdout memos that have both a label and a prediction."""
    holdout_df = predictions.filter("held_out").dropna(subset=["topic_label", "topic"])
    is_correct = (F.col("topic") == F.col("topic_label")).cast("double")
    return holdout_df.agg(
        F.count("*").alias("n_held_out"), F.avg(is_correct).alias("accuracy")
    )
