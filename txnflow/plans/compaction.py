"""Store compaction: remove duplicates caused by at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from txnflow.functions.text import non_empty
from txnflow.operators.versions import latest_per_key
from txnflow.record import names
from txnflow.session import new_scratch_path, write_table
from txnflow.sources.tables import read_table


def compact(store_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each transaction's latest arrival to `<output_dir>/current` and return that table.

    `copies` is the arrival count and `first_received_at` the earliest arrival time. Rows without
    an ID cannot be deduplicated and are written to `<output_dir>/without_id`. Fails if either
    table already exists.
    """
    latest_df = latest_per_key(
        store_df.where(non_empty("transactionid")),
        ["transactionid"],
        ["arrival_id"],
        copies=count("*"),
        first_received_at=F.min("received_at"),
    )
    store_df.where("transactionid IS NULL OR transactionid = ''").write.parquet(
        f"{output_dir}/without_id"
    )
    return write_table(latest_df, f"{output_dir}/current")


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store deduplicated to the latest version of each transaction."""
    compacted_df = compact(
        read_table(spark, data_dir, "received_txns"),
        new_scratch_path(spark, "compacted"),
    )
    return compacted_df.select("arrival_id", *names(), "copies", "first_received_at")
