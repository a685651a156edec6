"""Stream-static joins with transaction history and stream-stream joins with fraud reviews."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get_json_object,
    lit,
    timestamp_diff,
    unix_micros,
)

from txnflow.functions.dates import MICROS_PER_HOUR
from txnflow.functions.text import non_empty
from txnflow.operators.codec import POSITION_COLUMNS, decode, message_text
from txnflow.operators.copies import drop_copies
from txnflow.operators.joins import Salting, StaticLookup, prepare_lookup_with_stats
from txnflow.operators.versions import current_transactions
from txnflow.record import select_fields
from txnflow.session import materialize
from txnflow.sources.files import Folder
from txnflow.sources.tables import read_table, stream_table
from txnflow.streaming.jobs import StreamJob, append_to_table
from txnflow.streaming.replay import replay


def baseline_alerts_job(
    store: DataFrame, messages: DataFrame, folder: str
) -> StreamJob:
    """Alert on an unknown account, an amount above its historical maximum, or a new device.

    The baseline is computed from `store` once, when the job is built.
    """
    history = current_transactions(store, "accountid", "deviceid", "transactionamount")
    account_devices = materialize(
        history.where(non_empty("accountid"))
        .groupBy("accountid", "deviceid")
        .agg(F.max("transactionamount").alias("history_max"))
    )
    accounts = account_devices.groupBy("accountid").agg(
        F.max("history_max").alias("history_max"), lit(True).alias("account_seen")
    )
    devices = account_devices.selectExpr("accountid", "deviceid", "true AS device_seen")
    known_accounts = StaticLookup(
        prepare_lookup_with_stats(accounts), ["accountid"], store
    )
    known_devices = StaticLookup(
        prepare_lookup_with_stats(devices), ["accountid", "deviceid"], store
    )
    alerts = (
        decode(
            messages,
            select_fields(
                "transactionid", "accountid", "deviceid", "transactionamount"
            ),
        )
        .where(non_empty("accountid"))
        .transform(known_accounts.attach)
        .transform(known_devices.attach)
        .selectExpr(
            *POSITION_COLUMNS,
            "transactionid",
            "accountid",
            "history_max",
            "account_seen IS NULL AS unknown_account",
            "(transactionamount > history_max) IS TRUE AS above_max",
            "(deviceid <> '' AND device_seen IS NULL) IS TRUE AS new_device",
        )
        .where("unknown_account OR above_max OR new_device")
    )
    return append_to_table(alerts, folder)


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained messages that deviate from their account's historical baseline."""
    store = read_table(spark, data_dir, "received_txns")
    return replay(spark, data_dir, partial(baseline_alerts_job, store))


def compute_salts(reviews: DataFrame, messages: DataFrame) -> tuple[Salting, Salting]:
    """Compute the `salts` for `match_reviews_job` from existing reviews and messages."""
    return (
        Salting.for_rows(reviews, col("transactionid")),
        Salting.for_rows(messages, get_json_object(message_text(), "$.transactionid")),
    )


def match_reviews_job(
    reviews: DataFrame,
    messages: DataFrame,
    folder: str,
    max_wait_hours: int = 168,
    salts: tuple[Salting, Salting] = (Salting(), Salting()),
) -> StreamJob:
    """Join each message to its transaction's reviews decided within the next `max_wait_hours`.

    Neither stream has a watermark, so no match is lost however far one runs ahead. An ID that is
    resent indefinitely would skew one state partition, so the join key includes a publish-time
    bucket, and known hot keys on either side are salted.
    """
    max_wait_us = max_wait_hours * MICROS_PER_HOUR
    # State partitioning depends on the salts, so every run reuses those of the first run.
    saved_salts = Folder(messages.sparkSession, folder).settle(
        "salts.json", list(map(asdict, salts))
    )
    review_salting, message_salting = (Salting(**salting) for salting in saved_salts)

    def to_time_bucket(ts_col: str) -> Column:
        return expr(
            f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {max_wait_us})) div {max_wait_us}"
        )

    transactions = (
        decode(
            messages, select_fields("transactionid", "accountid", "transactionamount")
        )
        .where(non_empty("transactionid"))
        .withColumn("period", to_time_bucket("msg_timestamp"))
        .withColumn(
            "message_salt", message_salting.one_salt("transactionid", *POSITION_COLUMNS)
        )
        .withColumn("review_salt", review_salting.every_salt("transactionid"))
    )
    decisions = (
        reviews.where(non_empty("transactionid") & col("is_fraud").isNotNull())
        .transform(drop_copies, ["review_id"])
        .withColumn(
            "period",
            explode(
                array(to_time_bucket("reviewed_at"), to_time_bucket("reviewed_at") - 1)
            ),
        )
        .withColumn("message_salt", message_salting.every_salt("transactionid"))
        .withColumn(
            "review_salt", review_salting.one_salt("transactionid", "review_id")
        )
    )
    wait_us = unix_micros("reviewed_at") - unix_micros("msg_timestamp")
    matches = (
        transactions.join(
            decisions, ["transactionid", "period", "message_salt", "review_salt"]
        )
        .where(wait_us.between(0, max_wait_us))
        .select(
            "review_id",
            *POSITION_COLUMNS,
            "transactionid",
            "accountid",
            "transactionamount",
            "is_fraud",
            timestamp_diff("SECOND", "msg_timestamp", "reviewed_at").alias(
                "wait_seconds"
            ),
        )
    )
    return append_to_table(matches, folder)


def stream_match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained messages joined to review decisions made within the following week."""
    salts = compute_salts(
        read_table(spark, data_dir, "fraud_reviews"),
        read_table(spark, data_dir, "topic_messages"),
    )
    reviews = stream_table(spark, data_dir, "fraud_reviews")
    return replay(spark, data_dir, partial(match_reviews_job, reviews, salts=salts))
