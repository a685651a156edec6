"""Transaction volume and spending reports by channel, location and customer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    desc,
    expr,
    grouping_id,
    struct,
    to_date,
)

from txnflow.functions.text import normalize_label, label, non_empty
from txnflow.operators.ordering import top_n_per_group
from txnflow.operators.quantiles import medians, value_counts
from txnflow.operators.versions import current_transactions
from txnflow.session import materialize
from txnflow.sources.tables import read_table


def daily_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction counts, distinct accounts and amounts by day, channel and type.

    `rollup_level` is the number of dimensions rolled up, counting from the right.
    """
    transactions_df = current_transactions(
        read_table(spark, data_dir, "received_txns"),
        "accountid",
        "transactionamount",
        "transactiondate",
        "channel",
        "transactiontype",
    )
    dimensions = {
        "txn_day": to_date("transactiondate"),
        "channel": label("channel"),
        "transactiontype": label("transactiontype"),
    }
    return (
        transactions_df.where("transactiondate IS NOT NULL")
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            count("*").alias("transactions"),
            _count_distinct_accounts(),
            F.sum("transactionamount").alias("amount_total"),
            F.max("transactionamount").alias("amount_max"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def top_merchants_by_location(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each town's top merchants by transaction count, with their share of the town total."""
    store_df = read_table(spark, data_dir, "received_txns")
    merchant_totals_df = materialize(
        current_transactions(
            store_df, "accountid", "transactionamount", "location", "merchantid"
        )
        .withColumn("town", normalize_label("location"))
        .where(non_empty("town", "merchantid"))
        .groupBy("town", "merchantid")
        .agg(
            count("*").alias("transactions"),
            _count_distinct_accounts(),
            F.sum("transactionamount").alias("amount_total"),
        )
    )
    town_totals_df = merchant_totals_df.groupBy("town").agg(
        F.sum("transactions").alias("town_transactions")
    )
    rank_order = [desc("transactions"), "merchantid"]
    top_merchants_df = top_n_per_group(
        merchant_totals_df, ["town"], rank_order, top, "merchant_rank"
    )
    return top_merchants_df.join(town_totals_df, "town").selectExpr(
        "town",
        "merchant_rank",
        "merchantid",
        "transactions",
        "accounts",
        "amount_total",
        "transactions / town_transactions AS town_share",
    )


def customer_group_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median debit by age decade and occupation.

    Includes subtotals and a grand total. The decade is -1 if the age is null or out of range.
    """
    transactions_df = current_transactions(
        read_table(spark, data_dir, "received_txns"),
        "accountid",
        "transactionamount",
        "transactiontype",
        "customerage",
        "customeroccupation",
    )
    decade_expr = (
        "if(customerage BETWEEN 1 AND 119, customerage - customerage % 10, -1)"
    )
    debits_df = materialize(
        transactions_df.where(
            "transactiontype = 'Debit' AND transactionamount IS NOT NULL"
        ).select(
            expr(decade_expr).alias("decade"),
            label("customeroccupation").alias("job"),
            "accountid",
            "transactionamount",
        )
    )
    # Expand each debit into four grouping sets: its own group, both subtotals and the grand total.
    cube_df = debits_df.withColumn(
        "age_decade", expr("explode(array(decade, NULL))")
    ).withColumn("occupation", expr("explode(array(job, NULL))"))
    keys = ["age_decade", "occupation"]
    means_df = cube_df.groupBy(*keys).agg(
        count("*").alias("transactions"),
        _count_distinct_accounts(),
        avg("transactionamount").alias("amount_mean"),
    )
    medians_df = medians(
        value_counts(cube_df, keys, "transactionamount"), keys, "amount_median"
    )
    medians_df = medians_df.select(struct(*keys).alias("group"), "amount_median")
    return means_df.join(medians_df, struct(*keys) == col("group")).drop("group")


def _count_distinct_accounts() -> Column:
    return expr("count(DISTINCT nullif(accountid, '')) AS accounts")
