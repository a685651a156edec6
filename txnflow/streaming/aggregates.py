"""Streaming event-time aggregations.

Records can arrive weeks late and must still be counted, so these jobs set no watermark. They run
in update mode: a late record updates its group, and only changed groups are written. Partial
aggregation before the shuffle keeps a hot account from overloading one state partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, expr, window

from txnflow.functions.text import label, non_empty
from txnflow.operators.codec import PUBLISH_ORDER_COLUMNS, decode
from txnflow.operators.copies import drop_copies
from txnflow.operators.versions import latest_per_key
from txnflow.record import select_fields
from txnflow.streaming.jobs import StreamJob, upsert_to_table
from txnflow.streaming.replay import replay, replay_with_restarts


def hourly_totals_job(messages: DataFrame, folder: str) -> StreamJob:
    """Aggregate message counts, amounts and login retries by channel and hour."""
    totals = (
        _decode_dated_records(messages, "channel", "transactionamount", "loginattempts")
        .groupBy(
            date_trunc("hour", "transactiondate").alias("hour_start"),
            label("channel").alias("channel"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum("transactionamount").alias("amount_total"),
            F.max("transactionamount").alias("amount_max"),
            count_if(col("loginattempts") > 1).alias("login_retries"),
        )
    )
    return upsert_to_table(totals, folder, ["hour_start", "channel"])


def velocity_alerts_job(
    messages: DataFrame,
    folder: str,
    min_transactions: int = 4,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Alert on sliding windows where an account has `min_transactions` or more distinct IDs.

    Streaming does not support distinct counts, so each record is split into a transaction ID row
    and an amount row, which are deduplicated per window. IDs are counted; amounts are kept
    separately because a correction may raise the maximum.
    """
    keys = ["accountid", "window_start"]
    records = (
        _decode_dated_records(
            messages, "accountid", "transactionid", "transactionamount"
        )
        .where(non_empty("accountid", "transactionid"))
        .withColumn("window_start", window("transactiondate", length, slide)["start"])
    )
    stack_expr = expr("stack(2, transactionid, NULL, NULL, transactionamount)")
    stacked = records.select(
        *keys, stack_expr.alias("transactionid", "transactionamount")
    )
    alerts = (
        drop_copies(stacked, stacked.columns)
        .groupBy(*keys)
        .agg(
            count("transactionid").alias("transactions"),
            F.max("transactionamount").alias("amount_max"),
        )
        .where(col("transactions") >= min_transactions)
    )
    return upsert_to_table(alerts, folder, keys)


def account_state_job(messages: DataFrame, folder: str) -> StreamJob:
    """Track each account's latest balance, location and device.

    A late record never overwrites newer state.
    """
    state_columns = [
        "accountid",
        "accountbalance",
        "transactionid",
        "location",
        "deviceid",
    ]
    records = (
        _decode_dated_records(messages, *state_columns)
        .where(non_empty("accountid") & col("accountbalance").isNotNull())
        .select(*state_columns, "transactiondate", *PUBLISH_ORDER_COLUMNS)
    )
    state = latest_per_key(
        records,
        ["accountid"],
        ["transactiondate", *PUBLISH_ORDER_COLUMNS],
        first_seen=F.min("transactiondate"),
        messages=count("*"),
    ).selectExpr(
        "accountid",
        "first_seen",
        "transactiondate AS last_seen",
        "transactionid AS last_transactionid",
        "accountbalance AS balance",
        "location AS last_location",
        "deviceid AS last_deviceid",
        "messages",
    )
    return upsert_to_table(state, folder, ["accountid"])


def stream_hourly_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained topic and return hourly totals per channel."""
    return replay(spark, data_dir, hourly_totals_job)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-minute windows in the retained topic where an account has 4+ transactions."""
    return replay(spark, data_dir, velocity_alerts_job)


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained topic with one restart and return each account's final state."""
    return replay_with_restarts(spark, data_dir, account_state_job)


def _decode_dated_records(messages: DataFrame, *fields: str) -> DataFrame:
    return decode(messages, select_fields("transactiondate", *fields)).where(
        "transactiondate IS NOT NULL"
    )
