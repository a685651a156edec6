"""Monitoring of fraud rule performance and model feature drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, ln, try_divide

from txnflow.fraud.classifier import SIGNALS
from txnflow.fraud.rules import (
    find_amount_outliers,
    find_double_charges,
    find_location_changes,
)
from txnflow.fraud.signals import SIGNAL_FIELDS
from txnflow.operators.codec import decode
from txnflow.operators.versions import current_transactions, verdicts
from txnflow.session import materialize
from txnflow.sources.tables import read_table

RULES = {
    "amount_outliers": find_amount_outliers,
    "rapid_location_changes": find_location_changes,
    "double_charges": find_double_charges,
}
RULE_FIELDS = [
    "accountid",
    "transactiondate",
    "transactiontype",
    "transactionamount",
    "location",
    "merchantid",
]
BASELINE = "all_transactions"
# Signals are logarithms, ratios or flags, so a single bin width works for all of them.
BINS_PER_UNIT = 4


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule against review labels, alongside a baseline that flags every transaction.

    `precision` is the fraction of a rule's reviewed alerts that were fraud, `recall` the fraction
    of all confirmed fraud that it detected, and `lift` its precision divided by the baseline's.
    """
    store = read_table(spark, data_dir, "received_txns")
    transactions = materialize(current_transactions(store, *RULE_FIELDS))
    alerts_by_rule = {name: rule(transactions) for name, rule in RULES.items()} | {
        BASELINE: transactions
    }
    alerts = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("rule"), "transactionid")
            for name, df in alerts_by_rule.items()
        ),
    )

    def build_baseline_sql(metric: str) -> str:
        return f"max(if(rule = '{BASELINE}', {metric}, NULL)) OVER ()"

    return (
        alerts.join(
            verdicts(read_table(spark, data_dir, "fraud_reviews")),
            "transactionid",
            "left",
        )
        .groupBy("rule")
        .agg(
            count("*").alias("alerts"),
            count("is_fraud").alias("reviewed"),
            count_if("is_fraud").alias("confirmed"),
        )
        .withColumn("precision", try_divide("confirmed", "reviewed"))
        .selectExpr(
            "*",
            f"try_divide(confirmed, {build_baseline_sql('confirmed')}) AS recall",
            f"try_divide(precision, {build_baseline_sql('precision')}) AS lift",
        )
    )


def signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each signal's drift between the store (training data) and the topic.

    `stability_index` is the population stability index (PSI), with nulls in a separate bin.
    By convention, a PSI below 0.1 is stable and one above 0.25 suggests retraining.
    """
    stored = current_transactions(
        read_table(spark, data_dir, "received_txns"), *SIGNAL_FIELDS
    )
    streamed = decode(read_table(spark, data_dir, "topic_messages"))
    streamed = streamed.where("fault IS NULL AND transactionid <> ''")
    bins = (
        _bin_records(stored, is_stored=True)
        .union(_bin_records(streamed, is_stored=False))
        .groupBy("signal", "bin")
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS streamed"),
        )
    )
    # Add a pseudocount of 0.5 to keep the logarithm finite when a bin is empty on one side.
    window = Window.partitionBy("signal")
    expected, actual = (
        (bins[c] + 0.5) / F.sum(bins[c] + 0.5).over(window)
        for c in ("stored", "streamed")
    )
    return (
        bins.withColumn("shift", (actual - expected) * ln(actual / expected))
        .groupBy("signal")
        .agg(
            F.sum("stored").alias("stored_records"),
            F.sum("streamed").alias("streamed_records"),
            F.sum("shift").alias("stability_index"),
        )
    )


def _bin_records(records: DataFrame, is_stored: bool) -> DataFrame:
    bin_exprs = (
        f"floor({BINS_PER_UNIT} * ({sql})) AS {name}" for name, sql in SIGNALS.items()
    )
    binned = records.selectExpr(*bin_exprs).unpivot([], list(SIGNALS), "signal", "bin")
    return binned.withColumn("is_stored", lit(is_stored))
