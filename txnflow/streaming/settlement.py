"""Daily settlement totals per merchant, updated as transactions arrive and are corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, to_date

from txnflow.operators.joins import prepare_lookup
from txnflow.operators.versions import latest_per_key
from txnflow.session import materialize
from txnflow.sources.batch_tables import MergedTable
from txnflow.sources.files import Folder
from txnflow.sources.tables import read_table
from txnflow.streaming.jobs import StreamJob, to_batches
from txnflow.streaming.replay import replay_with_restarts
from txnflow.streaming.storage import (
    INITIAL_BATCH_ID,
    last_published,
    versions_from_messages,
    versions_from_store,
    transaction_table,
)

BOOKING_FIELDS = [
    "merchantid",
    "transactiondate",
    "transactiontype",
    "transactionamount",
]
_MERCHANT_DAY_KEYS = ["merchantid", "txn_day"]


def settlement_job(store: DataFrame, messages: DataFrame, folder: str) -> StreamJob:
    """Maintain debit and credit totals per merchant and day from each transaction's latest version.

    Each batch recomputes the days its transactions belong to or move out of. Subtracting the old
    amount instead would leave rounding errors, which could swamp the total if that amount was huge.
    """
    spark = store.sparkSession
    # Each batch stores the latest version for each of its IDs. A table created without this marker
    # file may also contain out-of-order messages, so its readers must still compare versions.
    job_folder = Folder(spark, folder)
    latest_only = job_folder.settle("winners_only.json", not job_folder.exists("table"))
    versions = transaction_table(spark, folder, newest_wins=latest_only)
    totals = MergedTable(
        spark,
        f"{folder}/totals",
        _MERCHANT_DAY_KEYS,
        lambda df: latest_per_key(df, _MERCHANT_DAY_KEYS, ["batch_id"]),
        newest_wins=True,
    )
    versions.append(versions_from_store(store, BOOKING_FIELDS), INITIAL_BATCH_ID)
    totals.append(
        _totals(_get_bookable_transactions(versions.read([INITIAL_BATCH_ID]))),
        INITIAL_BATCH_ID,
    )

    def settle_batch(batch: DataFrame, batch_id: int) -> None:
        changes = materialize(last_published(batch))
        changed_ids = prepare_lookup(changes.select("transactionid"))
        candidates = materialize(versions.current(among=changed_ids)).unionByName(
            changes
        )
        latest_versions = materialize(last_published(candidates))
        affected_days = prepare_lookup(
            _get_bookable_transactions(candidates).select(_MERCHANT_DAY_KEYS).distinct()
        )
        current = (
            versions.current()
            .join(changed_ids, "transactionid", "anti")
            .unionByName(latest_versions)
        )
        # Unioning the day keys leaves totals unchanged, but yields a row of zeros for an emptied day.
        bookings = (
            _get_bookable_transactions(current)
            .join(affected_days, _MERCHANT_DAY_KEYS, "semi")
            .unionByName(affected_days, True)
        )
        # Write the totals first, so a replay after that point does not need the replaced versions.
        totals.append(_totals(bookings), batch_id)
        versions.append(latest_versions, batch_id)

    changes = versions_from_messages(messages, BOOKING_FIELDS)
    return to_batches(
        changes,
        folder,
        settle_batch,
        lambda: totals.current().where("transactions > 0"),
    )


def stream_merchant_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlement totals after applying the retained topic to the store, across a restart."""
    store = read_table(spark, data_dir, "received_txns")
    return replay_with_restarts(spark, data_dir, partial(settlement_job, store))


def _get_bookable_transactions(versions: DataFrame) -> DataFrame:
    bookable = versions.where("merchantid <> '' AND transactiondate IS NOT NULL")
    return bookable.withColumn("txn_day", to_date("transactiondate"))


def _totals(bookings: DataFrame) -> DataFrame:
    def build_total_sql(txn_type: str) -> str:
        return f"coalesce(sum(transactionamount) FILTER (WHERE transactiontype = '{txn_type}'), 0)"

    return bookings.groupBy(_MERCHANT_DAY_KEYS).agg(
        count("transactionid").alias("transactions"),
        expr(build_total_sql("Debit")).alias("debit_total"),
        expr(build_total_sql("Credit")).alias("credit_total"),
    )
