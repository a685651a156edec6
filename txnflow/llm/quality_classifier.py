"""Supervised document quality scoring with an additive model over text features.

Features are extracted on the executors. Only the features of a bounded sample of labelled documents
are collected to the driver for training. The model is a few kilobytes, and scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, xxhash64

from txnflow.llm.additive_model import AdditiveModel, BoostingParams
from txnflow.llm.corpus import read_documents, read_labels
from txnflow.llm.ragged import RaggedArray
from txnflow.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 50_000

# Below 0.5 because dropping a good document is assumed to cost more than keeping a bad one.
MIN_SCORE = 0.3

FOLDS = 5


def held_out() -> Column:
    """Flag the deterministic 20% of ids held out from training. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict `labels.quality` on at most `max_rows` hash-sampled documents.

    Labels with a null id or a quality other than 0 or 1 are ignored. Multiple labels for an id are
    resolved by majority vote, and ties are dropped. Documents are deduplicated by id.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where("quality != 0.5")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .groupBy("doc_id")
        .agg(
            F.min("features").alias("features"), (F.min("quality") > 0.5).alias("good")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = RaggedArray.of_bytes(
        examples["features"].combine_chunks(), np.float32
    ).values
    targets = examples["good"].to_numpy().astype(float)
    return AdditiveModel.fit(features.reshape(-1, len(FEATURES)), targets, params)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is good. Null is scored as an empty string."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return score_texts(text)


def filter_by_score(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each row independently and keep those at or above `min_score`, with all columns."""
    return docs.where(quality_score(model) >= min_score)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every document with a model trained without the `held_out` labels."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, read_labels(spark, data_dir).where(~held_out()))
    score = quality_score(model).alias("score")
    scored = docs.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
