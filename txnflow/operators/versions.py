"""Deduplication of records produced by at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from txnflow.functions.text import non_empty

# Sort order for transactions within an account.
TIMELINE_ORDER = ["transactiondate", "arrival_id"]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus `aggregates` over all rows for that key.

    Uses an aggregation so that each task reduces a hot key to one row before the shuffle. An
    aggregate with the same name as an existing column replaces that column.
    """
    value_columns = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    sort_key = order[0] if len(order) == 1 else struct(*order)
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_columns), sort_key).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def current_transactions(store_df: DataFrame, *columns: str) -> DataFrame:
    """Return `transactionid`, `arrival_id` and `columns` for each transaction's latest arrival."""
    versions_df = store_df.where(non_empty("transactionid"))
    versions_df = versions_df.select("transactionid", "arrival_id", *columns)
    return latest_per_key(versions_df, ["transactionid"], ["arrival_id"])


def get_account_transactions(store_df: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated transactions that pass `filter_timeline_transactions`."""
    return filter_timeline_transactions(
        current_transactions(store_df, "accountid", "transactiondate", *columns)
    )


def filter_timeline_transactions(transactions_df: DataFrame) -> DataFrame:
    """Keep transactions that have the account ID and date required for an account timeline."""
    return transactions_df.where(
        non_empty("accountid") & col("transactiondate").isNotNull()
    )


def verdicts(reviews_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each transaction's latest non-null `is_fraud`, from reviews before `as_of` if set."""
    labeled_df = reviews_df.where(
        non_empty("transactionid") & col("is_fraud").isNotNull()
    )
    if as_of is not None:
        labeled_df = labeled_df.where(col("reviewed_at") < as_of)
    latest_df = latest_per_key(
        labeled_df, ["transactionid"], ["reviewed_at", "review_id"]
    )
    return latest_df.select("transactionid", "is_fraud")
