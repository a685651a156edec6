"""A relay that sends each record together with its fraud score."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txnflow.fraud.classifier import FraudModel, train_on_store
from txnflow.operators.delivery import dry_run_endpoint, echoed_records
from txnflow.record import Field, select_fields
from txnflow.session import new_scratch_path
from txnflow.sources.tables import read_table
from txnflow.sources.topics import RetainedTopic
from txnflow.streaming.relay import Relay

SCORE_FIELD = Field("fraud_probability", "double")


def with_scores(relay: Relay, model_path: str) -> Relay:
    """Return a copy of `relay` that adds the saved model's fraud score to each record.

    Messages that are corrupt or have no ID are quarantined, since their scores would be unusable.
    """
    model = FraudModel.load(relay.topic.spark, model_path)

    def score_records(records: DataFrame) -> DataFrame:
        fault = expr("coalesce(fault, if(transactionid <> '', NULL, 'no_id'))")
        return model.score(records.withColumn("fault", fault))

    steps = (*relay.prepare, score_records)
    fields = (*relay.fields, SCORE_FIELD)
    return replace(relay, prepare=steps, fields=fields, on_corrupt="quarantine")


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    known_at: datetime = datetime(2024, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on the store, relay the retained topic to a mock receiver, and return the scores."""
    store = read_table(spark, data_dir, "received_txns")
    reviews = read_table(spark, data_dir, "fraud_reviews")
    model_path = new_scratch_path(spark, "fraud-model")
    train_on_store(store, reviews, known_at).save(spark, model_path)

    topic = RetainedTopic(spark, data_dir)
    folder = new_scratch_path(spark, "relay")
    relay = Relay(topic, dry_run_endpoint(), folder, max_batch_messages=None)
    receipts = with_scores(relay, model_path).drain().receipts()
    received = echoed_records(
        receipts, fields=[*select_fields("transactionid"), SCORE_FIELD]
    )
    return received.select("trace.*", "transactionid", SCORE_FIELD.name)
