"""Streaming jobs that archive, upsert or deduplicate the topic's messages into persistent tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from txnflow.functions.text import non_empty
from txnflow.operators.codec import PUBLISH_ORDER_COLUMNS, content_hash, decode
from txnflow.operators.copies import drop_copies
from txnflow.operators.versions import current_transactions, latest_per_key
from txnflow.record import names
from txnflow.sources.batch_tables import BucketedTable, MergedTable
from txnflow.sources.day_tables import DayTable
from txnflow.sources.tables import read_table
from txnflow.streaming.jobs import StreamJob, to_batches, append_to_table
from txnflow.streaming.replay import replay_with_restarts

INITIAL_BATCH_ID = -1


def archive_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table written by `archive_job`, e.g. to compact its small files."""
    return DayTable(spark, f"{folder}/table", "txn_day")


def archive_job(messages: DataFrame, folder: str) -> StreamJob:
    """Decode every message and append it to a table partitioned by transaction day."""
    records = decode(messages).selectExpr(
        *PUBLISH_ORDER_COLUMNS, *names(), "date(transactiondate) AS txn_day"
    )
    table = archive_table(messages.sparkSession, folder)
    table.declare(records.schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Rebalance to write a low-volume day as one file and split a skewed day across tasks.
        table.append(batch.hint("rebalance", "txn_day"), batch_id)

    return to_batches(records, folder, append_batch, table.current)


def archive_topic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the retained topic across a restart and return daily control totals."""
    return compute_daily_totals(replay_with_restarts(spark, data_dir, archive_job))


def compute_daily_totals(archive: DataFrame) -> DataFrame:
    """Return the archive's counts, total amount and publish time range per transaction day."""
    return archive.groupBy("txn_day").agg(
        count("*").alias("messages"),
        expr("count(DISTINCT nullif(transactionid, ''))").alias("transactions"),
        F.sum("transactionamount").alias("amount_total"),
        F.min("msg_timestamp").alias("first_published"),
        F.max("msg_timestamp").alias("last_published"),
    )


def transaction_table(
    spark: SparkSession, folder: str, newest_wins: bool = False
) -> MergedTable:
    """Return the `upsert_job` table. Initial rows have no offset, so any message supersedes them."""
    return BucketedTable(
        spark,
        f"{folder}/table",
        ["transactionid"],
        last_published,
        newest_wins=newest_wins,
    )


def upsert_job(store: DataFrame, messages: DataFrame, folder: str) -> StreamJob:
    """Seed one row per transaction from the store, then upsert the latest valid message per ID.

    Versions are ordered by publish time rather than arrival time, so resends, replays and
    out-of-order messages are safe. Reading the job's output compacts the table first.
    """
    table = transaction_table(store.sparkSession, folder)
    table.append(versions_from_store(store, names()[1:]), INITIAL_BATCH_ID)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(last_published(batch), batch_id)

    def compact_and_read() -> DataFrame:
        table.compact()
        origin = when(col("msg_offset").isNull(), "kept").when(
            col("was_stored"), "updated"
        )
        return table.current().select(
            *names(), origin.otherwise("inserted").alias("origin")
        )

    return to_batches(
        versions_from_messages(messages, names()[1:]),
        folder,
        merge_batch,
        compact_and_read,
    )


def upsert_topic_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store merged with the retained topic; `origin` is 'kept', 'updated' or 'inserted'."""
    store = read_table(spark, data_dir, "received_txns")
    return replay_with_restarts(spark, data_dir, partial(upsert_job, store), runs=3)


def drop_resends_job(messages: DataFrame, folder: str) -> StreamJob:
    """Deduplicate records by content and append each first occurrence. Corrections are preserved.

    Resends can arrive months apart, so there is no watermark. To keep the state small, only a
    digest of each record is stored.
    """
    records = decode(messages).where(non_empty("transactionid")).select(*names())
    deduplicated = drop_copies(records.withColumn("digest", content_hash()), ["digest"])
    return append_to_table(deduplicated.drop("digest"), folder)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained topic's distinct records, deduplicated across a restart."""
    return replay_with_restarts(spark, data_dir, drop_resends_job)


def versions_from_store(store: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the store's current version of each transaction in the `transaction_table` schema."""
    return current_transactions(store, *fields).selectExpr(
        "transactionid",
        *fields,
        "CAST(NULL AS timestamp) AS msg_timestamp",
        "CAST(NULL AS bigint) AS msg_partition",
        "CAST(NULL AS bigint) AS msg_offset",
        "true AS was_stored",
    )


def versions_from_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return valid messages that have a transaction ID, in the `transaction_table` schema."""
    valid_records = decode(messages).where(
        col("fault").isNull() & non_empty("transactionid")
    )
    return valid_records.selectExpr(
        "transactionid", *fields, *PUBLISH_ORDER_COLUMNS, "false AS was_stored"
    )


def last_published(rows: DataFrame) -> DataFrame:
    """Return the most recently published version of each transaction in `rows`."""
    return latest_per_key(
        rows, ["transactionid"], PUBLISH_ORDER_COLUMNS, was_stored=F.max("was_stored")
    )
