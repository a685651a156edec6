"""Store audits: incomplete records, corrections, and account continuity breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.functions.text import non_empty
from txnflow.operators.ordering import previous_row, with_window_measures
from txnflow.operators.versions import TIMELINE_ORDER, get_account_transactions
from txnflow.record import EXPORT_FIELDS, names
from txnflow.session import materialize
from txnflow.sources.tables import read_table

BALANCE_TOLERANCE = 0.005


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received records with nulls in any of the 20 required fields, listing those fields.

    The relay sends null for any field it cannot parse, so the receiver must expect such records.
    """
    missing_fields_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in names()
    )
    return (
        read_table(spark, data_dir, "received_txns")
        .where(" OR ".join(f"{name} IS NULL" for name in names()))
        .selectExpr(
            "arrival_id",
            "transactionid",
            f"concat_ws(',', {missing_fields_sql}) AS missing_fields",
        )
    )


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction version that differs from the previous one, with the changed fields.

    Profiles are resampled on every send, so a profile change does not count as a correction.
    """
    compare_cols = [name for name in names(EXPORT_FIELDS) if name != "transactionid"]
    store = read_table(spark, data_dir, "received_txns").where(
        non_empty("transactionid")
    )
    with_previous = with_window_measures(
        store.select("transactionid", "arrival_id", *compare_cols),
        ["transactionid"],
        ["arrival_id"],
        old=previous_row("arrival_id", *compare_cols),
    )
    changed_fields_sql = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in compare_cols
    )
    return with_previous.selectExpr(
        "arrival_id",
        "transactionid",
        "old.arrival_id AS previous_arrival_id",
        f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
        "old.transactionamount AS old_amount",
        "transactionamount AS new_amount",
    ).where("previous_arrival_id IS NOT NULL AND changed_fields <> ''")


def account_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose previous date or balance conflicts with the prior transaction.

    A break indicates a missing or incorrect transaction in the account's history.
    """
    transactions = get_account_transactions(
        read_table(spark, data_dir, "received_txns"),
        "transactiontype",
        "transactionamount",
        "accountbalance",
        "previoustransactiondate",
    )
    with_previous = with_window_measures(
        materialize(transactions),
        ["accountid"],
        TIMELINE_ORDER,
        prior=previous_row("transactionid", "transactiondate", "accountbalance"),
    )
    expected_balance_sql = """prior.accountbalance + CASE transactiontype
        WHEN 'Credit' THEN transactionamount WHEN 'Debit' THEN -transactionamount END"""
    return with_previous.selectExpr(
        "transactionid",
        "accountid",
        "prior.transactionid AS previous_transactionid",
        "prior.transactiondate AS expected_date",
        "(previoustransactiondate <> prior.transactiondate) IS TRUE AS date_break",
        f"{expected_balance_sql} AS expected_balance",
        f"(abs({expected_balance_sql} - accountbalance) > {BALANCE_TOLERANCE}) IS TRUE AS balance_break",
    ).where("date_break OR balance_break")
