"""Rule-based detection of suspicious transactions and IP addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from txnflow.functions.dates import seconds_between
from txnflow.functions.text import normalize_label, non_empty
from txnflow.operators.joins import prepare_lookup
from txnflow.operators.ordering import previous_row, with_window_measures
from txnflow.operators.quantiles import medians, value_counts
from txnflow.operators.versions import (
    TIMELINE_ORDER,
    get_account_transactions,
    current_transactions,
    filter_timeline_transactions,
)
from txnflow.session import materialize
from txnflow.sources.tables import read_table

OUTLIER_DEVIATIONS = 5
MIN_DEBITS = 5
TRAVEL_SECONDS = 3600
DOUBLE_CHARGE_SECONDS = 60


def amount_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OUTLIER_DEVIATIONS,
    min_debits: int = MIN_DEBITS,
) -> DataFrame:
    """Return debits more than `threshold` median absolute deviations above the account median."""
    received_txns = read_table(spark, data_dir, "received_txns")
    current = current_transactions(
        received_txns, "accountid", "transactiontype", "transactionamount"
    )
    return find_amount_outliers(current, threshold, min_debits)


def find_amount_outliers(
    current: DataFrame,
    threshold: float = OUTLIER_DEVIATIONS,
    min_debits: int = MIN_DEBITS,
) -> DataFrame:
    """Find unusually large debits per account using the median absolute deviation (MAD).

    Unlike the mean and standard deviation, the median and MAD are robust to a few huge amounts.
    """
    account_keys = ["accountid"]
    debits = materialize(
        current.where("accountid <> '' AND transactiontype = 'Debit'")
        .where("transactionamount IS NOT NULL")
        .selectExpr(
            "transactionid", "accountid", "round(transactionamount * 100) AS cents"
        )
    )
    median_df = medians(
        value_counts(debits, account_keys, "cents"), account_keys, "median_cents"
    )
    deviations = debits.join(
        prepare_lookup(median_df.where(col("size") >= min_debits)), account_keys
    )
    deviations = deviations.selectExpr(
        "*", "cents - median_cents AS excess", "abs(excess) AS distance"
    )
    mad_df = medians(
        value_counts(deviations, account_keys, "distance"), account_keys, "mad_cents"
    )
    return (
        deviations.join(
            prepare_lookup(mad_df.where("mad_cents > 0").drop("size")), account_keys
        )
        .where(col("excess") > threshold * col("mad_cents"))
        .selectExpr(
            "transactionid",
            "accountid",
            "try_cast(cents AS bigint) AS amount_cents",
            "median_cents",
            "mad_cents",
            "excess / mad_cents AS score",
        )
    )


def rapid_location_changes(
    spark: SparkSession, data_dir: str, within_seconds: int = TRAVEL_SECONDS
) -> DataFrame:
    """Return transactions made in a different town shortly after the account's previous one."""
    received_txns = read_table(spark, data_dir, "received_txns")
    return find_location_changes(
        get_account_transactions(received_txns, "location"), within_seconds
    )


def find_location_changes(
    current: DataFrame, within_seconds: int = TRAVEL_SECONDS
) -> DataFrame:
    txns_with_town = (
        filter_timeline_transactions(current)
        .select(
            "transactionid",
            "accountid",
            *TIMELINE_ORDER,
            normalize_label("location").alias("town"),
        )
        .where(non_empty("town"))
    )
    return (
        _filter_within_gap(txns_with_town, ["accountid"], within_seconds, "town")
        .where("town <> prior.town")
        .selectExpr(
            "transactionid",
            "accountid",
            "prior.transactionid AS previous_transactionid",
            "prior.town AS from_town",
            "town AS to_town",
            "gap_seconds",
        )
    )


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Return debits that repeat a recent account, merchant and amount under a different ID."""
    received_txns = read_table(spark, data_dir, "received_txns")
    current = get_account_transactions(
        received_txns, "merchantid", "transactionamount", "transactiontype"
    )
    return find_double_charges(current, within_seconds)


def find_double_charges(
    current: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    charge_keys = ["accountid", "merchantid", "transactionamount"]
    debits = (
        filter_timeline_transactions(current)
        .where(
            "transactiontype = 'Debit' AND transactionamount > 0 AND merchantid <> ''"
        )
        .select("transactionid", *TIMELINE_ORDER, *charge_keys)
    )
    return _filter_within_gap(debits, charge_keys, within_seconds).selectExpr(
        "transactionid",
        "prior.transactionid AS previous_transactionid",
        *charge_keys,
        "gap_seconds",
    )


def shared_ip_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly usage and login retry counts for IPs used online by multiple accounts."""
    received_txns = read_table(spark, data_dir, "received_txns")
    return (
        get_account_transactions(
            received_txns, "channel", "ipaddress", "deviceid", "loginattempts"
        )
        .where("channel = 'Online' AND ipaddress <> ''")
        .groupBy("ipaddress", trunc("transactiondate", "week").alias("week_start"))
        .agg(
            expr("count(*) AS transactions"),
            expr("count(DISTINCT accountid) AS accounts"),
            expr(
                "count(DISTINCT accountid) FILTER (WHERE loginattempts > 1) AS retry_accounts"
            ),
            expr("count(DISTINCT nullif(deviceid, '')) AS devices"),
            expr("max(loginattempts) AS max_attempts"),
        )
        .where("accounts >= 2")
    )


def _filter_within_gap(
    df: DataFrame, keys: Sequence[str], max_gap_seconds: int, *columns: str
) -> DataFrame:
    """Add `prior` and `gap_seconds` per key, keeping rows with a gap up to `max_gap_seconds`."""
    prior = previous_row("transactionid", "transactiondate", *columns)
    return (
        with_window_measures(materialize(df), keys, TIMELINE_ORDER, prior=prior)
        .withColumn(
            "gap_seconds", seconds_between("prior.transactiondate", "transactiondate")
        )
        .where(col("gap_seconds") <= max_gap_seconds)
    )
