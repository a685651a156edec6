"""Unsupervised anomaly detection for transactions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, log1p, var_pop

from txnflow.fraud.signals import BEHAVIOUR_SIGNALS, SIGNAL_FIELDS
from txnflow.operators.ordering import with_row_number
from txnflow.operators.versions import current_transactions
from txnflow.session import materialize_with_metrics
from txnflow.sources.tables import read_table

# Each signal is modelled with a Student's t-distribution. Its heavy tails keep one extreme signal
# from outweighing several moderately anomalous ones.
DEGREES_OF_FREEDOM = 3


def anomaly_scores(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Compute an anomaly score per transaction and flag the top `1 / one_in` fraction.

    The score is the negative log-likelihood of the behaviour signals, up to a constant.
    """
    transactions = current_transactions(
        read_table(spark, data_dir, "received_txns"), "accountid", *SIGNAL_FIELDS
    )
    signals, stats = materialize_with_metrics(
        transactions.selectExpr(
            "transactionid",
            "accountid",
            *(f"{sql} AS {name}" for name, sql in BEHAVIOUR_SIGNALS.items()),
        ),
        transactions=count("*"),
        **{name: array(avg(name), var_pop(name)) for name in BEHAVIOUR_SIGNALS},
    )
    score = lit(0.0)
    for name in BEHAVIOUR_SIGNALS:
        mean, variance = stats[name]
        if variance:
            distance = (col(name) - mean) ** 2 / (variance * DEGREES_OF_FREEDOM)
            score += coalesce(log1p(distance), lit(0.0))
    scored = signals.select("transactionid", "accountid", score.alias("anomaly_score"))
    return _flag_top_scores(
        scored, math.ceil(stats["transactions"] / one_in), stats["transactions"]
    )


def _flag_top_scores(scored: DataFrame, top_n: int, total_rows: int) -> DataFrame:
    """Flag the `top_n` scores, ranking only those above a conservative approximate quantile."""
    fraction = (top_n + 1) / max(total_rows, 1)
    quantile = scored.approxQuantile(
        "anomaly_score", [max(0.0, 1 - 2 * fraction)], min(fraction, 1) / 4
    )
    is_candidate = col("anomaly_score") >= min(quantile, default=0.0)
    order_by = [-col("anomaly_score"), "transactionid"]
    ranked = with_row_number(scored.where(is_candidate), order_by, "place")
    ranked = ranked.select(*scored.columns, (col("place") < top_n).alias("is_flagged"))
    return ranked.union(
        scored.where(~is_candidate).withColumn("is_flagged", lit(False))
    )
