"""Redelivery of batches that a relay skipped and the topic still retains."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnflow.audits.deliveries import get_delivery_status
from txnflow.operators.codec import POSITION_COLUMNS, decode, encode_record_json
from txnflow.operators.delivery import Endpoint, dry_run_endpoint, echoed_records
from txnflow.operators.outbox import Outbox
from txnflow.record import names
from txnflow.session import new_scratch_path
from txnflow.sources.tables import read_table

log = logging.getLogger(__name__)


def redeliver(
    messages_df: DataFrame,
    delivery_log_df: DataFrame,
    endpoint: Endpoint,
    outbox_dir: str,
) -> DataFrame:
    """Resend messages whose logged delivery attempts all failed, and return all receipts.

    Messages with no delivery attempt are left to the relay. Receipts are persisted in
    `outbox_dir`, so later runs skip messages that have already been accepted.
    """
    outbox = Outbox(
        messages_df.sparkSession,
        endpoint,
        outbox_dir,
        messages_df.select(*POSITION_COLUMNS).schema,
    )
    lost_df = get_delivery_status(messages_df, delivery_log_df).where(
        col("status") == "lost"
    )
    records_df = decode(
        outbox.unsent(messages_df.join(lost_df, POSITION_COLUMNS, "semi"))
    )
    sent_count = outbox.send(
        records_df.withColumn("json", encode_record_json(records_df))
    )
    log.info("delivered %d lost messages", sent_count)
    return outbox.receipts.read()


def redeliver_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver lost messages to a dry-run endpoint; return the records with topic positions."""
    receipts_df = redeliver(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "delivery_log"),
        dry_run_endpoint(),
        new_scratch_path(spark, "redelivery"),
    )
    return echoed_records(receipts_df).select("trace.*", *names())
