"""Sketch-based approximations for reports whose exact results would require the full store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from txnflow.functions.text import label, non_empty
from txnflow.operators.bloom import probe_filter, write_filter
from txnflow.operators.codec import POSITION_COLUMNS, decode
from txnflow.operators.versions import current_transactions
from txnflow.record import select_fields
from txnflow.session import new_scratch_path, write_table
from txnflow.sources.tables import read_table

# 2 ** 14 HyperLogLog registers have a standard error of 0.8%.
SKETCH_BITS = 14
ACTIVE_WINDOW_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_account_sketches(store_df: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of account IDs for each day."""
    return (
        store_df.where(non_empty("accountid") & col("transactiondate").isNotNull())
        .groupBy(to_date("transactiondate").alias("txn_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("accountid", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_accounts(sketches_df: DataFrame) -> DataFrame:
    """Estimate active accounts over trailing 1, 7 and 30-day windows for each day with a sketch."""

    def estimate_for_window(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"accounts_{days}d")

    return (
        sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("txn_day", "age").alias("txn_day"))
        .agg(
            expr("sum(if(age = 0, row_count, 0)) AS row_count"),
            *map(estimate_for_window, ACTIVE_WINDOW_DAYS),
        )
        .where("row_count > 0")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts from persisted daily sketches."""
    sketches_df = daily_account_sketches(read_table(spark, data_dir, "received_txns"))
    return estimate_active_accounts(
        write_table(sketches_df, new_scratch_path(spark, "account-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by channel and transaction type, for setting alert thresholds."""
    store_df = read_table(spark, data_dir, "received_txns")
    keys = ["channel", "transactiontype"]
    percentiles = percentile_approx(
        "transactionamount", [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        current_transactions(store_df, *keys, "transactionamount")
        .where("transactionamount IS NOT NULL")
        .groupBy(*(label(key).alias(key) for key in keys))
        .agg(
            count("*").alias("transactions"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_resend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to flag messages whose transaction may already be in the store.

    Only flagged messages need an exact lookup.
    """
    filter_path = new_scratch_path(spark, "stored-ids")
    store_df = read_table(spark, data_dir, "received_txns")
    write_filter(
        store_df.where(non_empty("transactionid")), "transactionid", filter_path
    )
    records_df = decode(
        read_table(spark, data_dir, "topic_messages"), select_fields("transactionid")
    )
    incoming_df = records_df.where(non_empty("transactionid")).select(
        *POSITION_COLUMNS, "transactionid"
    )
    return probe_filter(incoming_df, "transactionid", filter_path, "maybe_stored")
