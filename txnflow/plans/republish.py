"""Republish existing data to new topics: rekey by account or backfill from the store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, nullif

from txnflow.functions.text import decode_utf8, encode_utf8
from txnflow.operators.codec import (
    POSITION_COLUMNS,
    PUBLISH_ORDER_COLUMNS,
    decode,
    encode_message_value,
)
from txnflow.operators.ordering import count_before, with_window_measures
from txnflow.record import names, select_fields
from txnflow.session import materialize, new_scratch_path
from txnflow.sources.tables import read_table
from txnflow.sources.topics import Topic
from txnflow.streaming.jobs import StreamJob, append_to_table
from txnflow.streaming.replay import create_scratch_topic

KEYED_PARTITIONS = 12
BACKFILL_SEGMENT_ROWS = 1000
BACKFILL_TRIGGERS = 4
BACKFILL_SEGMENTS_PER_CORE = 512
BACKFILL_SEGMENTS_PER_FILE = 128


def repartition_by_account(
    messages_df: DataFrame, keyed_topic: Topic, unkeyed_path: str
) -> None:
    """Copy messages to a topic keyed by account, preserving publish order within each account.

    Values are copied byte for byte, and headers record the source partition and offset. Messages
    without an account ID are appended to the Parquet table at `unkeyed_path`.
    """
    message_key = encode_utf8(nullif(col("accountid"), lit("")))
    keyed_df = materialize(
        decode(messages_df, select_fields("accountid")).select(
            message_key.alias("msg_key"), "msg_value", *PUBLISH_ORDER_COLUMNS
        )
    )
    keyed_df.where("msg_key IS NULL").drop("msg_key").write.mode("append").parquet(
        unkeyed_path
    )
    source_position = expr(
        "map('msg_partition', string(msg_partition), 'msg_offset', string(msg_offset))"
    )
    output_df = keyed_df.where("msg_key IS NOT NULL").withColumn(
        "msg_headers", source_position
    )
    keyed_topic.append(output_df, PUBLISH_ORDER_COLUMNS)


def rekey_topic_by_account(
    spark: SparkSession, data_dir: str, partitions: int = KEYED_PARTITIONS
) -> DataFrame:
    """Rekey retained messages by account and return each one's old and new partition and offset."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    topic = create_scratch_topic(spark, partitions)
    repartition_by_account(messages_df, topic, new_scratch_path(spark, "unkeyed"))
    rekeyed_df = topic.read().select(
        *(
            col("msg_headers")[name].cast("bigint").alias(name)
            for name in POSITION_COLUMNS
        ),
        decode_utf8(col("msg_key")).alias("accountid"),
        col("msg_partition").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
    )
    numbered_df = with_window_measures(
        rekeyed_df, ["accountid"], ["new_offset"], earlier=count_before()
    )
    return numbered_df.selectExpr(
        *POSITION_COLUMNS,
        "accountid",
        "earlier + 1 AS account_seq",
        "new_partition",
        "new_offset",
    )


def backfill(store_df: DataFrame, target_topic: Topic) -> None:
    """Publish every stored row, ordered by event time (nulls last) within each partition."""
    records_df = store_df.select(
        "arrival_id", isnull("transactiondate").alias("undated"), *names()
    )
    order = ["undated", "transactiondate", "arrival_id"]
    target_topic.append(records_df, order, value=encode_message_value(records_df))


def rate_limited_backfill_job(
    store_df: DataFrame, segments_per_trigger: int | None = None
) -> StreamJob:
    """Backfill a scratch topic and return a job that reads `segments_per_trigger` per micro-batch.

    The default is about a quarter of the segments, capped at enough to saturate the cluster.
    """
    spark = store_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if segments_per_trigger is None:
        segments_per_core = math.ceil(
            store_df.count() / (BACKFILL_SEGMENT_ROWS * BACKFILL_TRIGGERS * num_cores)
        )
        segments_per_trigger = num_cores * min(
            max(segments_per_core, 1), BACKFILL_SEGMENTS_PER_CORE
        )
    # Segments that are always read in the same micro-batch can share a file.
    segments_per_file = min(
        max(segments_per_trigger // num_cores, 1), BACKFILL_SEGMENTS_PER_FILE
    )
    topic = create_scratch_topic(
        spark, segment_rows=BACKFILL_SEGMENT_ROWS * segments_per_file
    )
    backfill(store_df, topic)
    records_df = decode(
        topic.read_stream(segments_per_trigger * BACKFILL_SEGMENT_ROWS)
    ).selectExpr(
        "msg_offset AS seq",
        f"msg_offset div {BACKFILL_SEGMENT_ROWS} AS segment_no",
        *names(),
    )
    return append_to_table(records_df, new_scratch_path(spark, "backfill"))


def backfill_store_to_topic(
    spark: SparkSession, data_dir: str, segments_per_trigger: int | None = None
) -> DataFrame:
    """Backfill a topic from the store and return the records consumed from it."""
    store_df = read_table(spark, data_dir, "received_txns")
    return rate_limited_backfill_job(store_df, segments_per_trigger).drain()
