"""Account history reports: monthly statements, daily balances and occupation changes.

Statements and balances aggregate by month or day first, so window partition sizes are bounded
by the date range regardless of an account's transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    last,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
)

from txnflow.functions.text import non_empty
from txnflow.operators.ordering import (
    count_before,
    previous_row,
    with_window_measures,
    sum_per_key,
)
from txnflow.operators.versions import TIMELINE_ORDER, get_account_transactions
from txnflow.session import materialize
from txnflow.sources.tables import read_table


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits, credits, and opening and closing balances per account and active month."""
    store_df = read_table(spark, data_dir, "received_txns")

    def sum_amounts(transaction_type: str) -> Column:
        amount = when(
            col("transactiontype") == transaction_type, col("transactionamount")
        )
        return coalesce(F.sum(amount), lit(0.0))

    monthly_df = (
        get_account_transactions(
            store_df, "transactiontype", "transactionamount", "accountbalance"
        )
        .groupBy("accountid", trunc("transactiondate", "month").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            sum_amounts("Debit").alias("debit_total"),
            sum_amounts("Credit").alias("credit_total"),
            _last_balance().alias("closing_balance"),
        )
    )
    account_window = Window.partitionBy("accountid").orderBy("month_start")
    opening_balance = last("closing_balance", ignorenulls=True).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_df.select(
        *monthly_df.columns[:-1],
        opening_balance.alias("opening_balance"),
        "closing_balance",
    )


def end_of_day_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily balances per account, forward-filled from its first to last reported balance."""
    store_df = read_table(spark, data_dir, "received_txns")
    next_active_day = lead("active_day").over(
        Window.partitionBy("accountid").orderBy("active_day")
    )
    return (
        get_account_transactions(store_df, "accountbalance")
        .where("accountbalance IS NOT NULL")
        .groupBy("accountid", to_date("transactiondate").alias("active_day"))
        .agg(_last_balance().alias("balance"), count("*").alias("transactions"))
        .withColumn(
            "idle_after", coalesce(datediff(next_active_day, "active_day") - 1, lit(0))
        )
        .withColumn("idle_days", expr("explode(sequence(0, idle_after))"))
        .selectExpr(
            "accountid",
            "date_add(active_day, idle_days) AS balance_day",
            "balance",
            "if(idle_days = 0, transactions, 0) AS transactions",
            "idle_days",
        )
    )


def occupation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each account holder's occupation from their transactions."""
    store_df = read_table(spark, data_dir, "received_txns")
    transactions_df = get_account_transactions(store_df, "customeroccupation").drop(
        "transactionid"
    )
    lagged_df = with_window_measures(
        materialize(transactions_df.where(non_empty("customeroccupation"))),
        ["accountid"],
        TIMELINE_ORDER,
        prior=previous_row("customeroccupation"),
        place=count_before(),
        length=sum_per_key(lit(1)),
    )
    changes_df = lagged_df.where(
        "NOT customeroccupation <=> prior.customeroccupation"
    ).selectExpr(
        "accountid",
        "customeroccupation",
        "transactiondate",
        "length - place AS rows_left",
    )
    # Versions are sorted newest first, so the previous row is the next version in time.
    versions_df = with_window_measures(
        materialize(changes_df),
        ["accountid"],
        ["rows_left"],
        following=previous_row("transactiondate", "rows_left"),
        later_runs=count_before(),
        all_runs=sum_per_key(lit(1)),
    )
    return versions_df.selectExpr(
        "accountid",
        "all_runs - later_runs AS version_no",
        "customeroccupation",
        "transactiondate AS valid_from",
        "following.transactiondate AS valid_to",
        "rows_left - coalesce(following.rows_left, 0) AS transactions",
        "later_runs = 0 AS is_current",
    )


def _last_balance() -> Column:
    has_balance = col("accountbalance").isNotNull()
    return max_by("accountbalance", when(has_balance, struct(*TIMELINE_ORDER)))
