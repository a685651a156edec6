"""Point-in-time features, using only the history known strictly before each transaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, rank, row_number, when

from txnflow.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND
from txnflow.functions.text import non_empty
from txnflow.operators.ordering import count_before, with_window_measures
from txnflow.operators.trailing import TrailingSum, with_history
from txnflow.operators.versions import get_account_transactions, current_transactions
from txnflow.session import materialize
from txnflow.sources.tables import read_table

VELOCITY_HOURS = {"so_far": 0, "until_1h": 1, "until_24h": 24, "until_7d": 168}
NOVELTY_FLAGS = {
    "deviceid": "new_device",
    "ipaddress": "new_ip",
    "merchantid": "new_merchant",
    "location": "new_location",
}


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account activity over the hour, day and week before each transaction."""
    transactions = get_account_transactions(
        read_table(spark, data_dir, "received_txns"), "transactionamount"
    )
    events = transactions.selectExpr(
        "transactionid",
        "accountid",
        "arrival_id",
        "unix_micros(transactiondate) AS micros",
        "1 AS n",
        "abs(transactionamount) AS amount",
    )
    lags = {name: hours * MICROS_PER_HOUR for name, hours in VELOCITY_HOURS.items()}
    amount_24h = TrailingSum("amount", lags["until_24h"])
    histories = with_history(
        materialize(events),
        ["accountid"],
        "micros",
        "arrival_id",
        lags,
        ["n"],
        amount_24h=amount_24h,
    )
    return histories.selectExpr(
        "transactionid",
        "accountid",
        "so_far.n - until_1h.n AS count_1h",
        "so_far.n - until_24h.n AS count_24h",
        "so_far.n - until_7d.n AS count_7d",
        "amount_24h",
        f"(micros - so_far.latest) / {MICROS_PER_SECOND} AS seconds_since_last",
    )


def novelty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction's device, IP, merchant and location are new to its account.

    A value is new only at the timestamp when the account first uses it. The values are shuffled
    only to find those transactions; all later stages shuffle just IDs, timestamps and flags.
    """
    transactions = materialize(
        get_account_transactions(
            read_table(spark, data_dir, "received_txns"), *NOVELTY_FLAGS
        )
    )
    key_cols = ["transactionid", "accountid", "transactiondate"]

    def find_first_uses(field: str) -> DataFrame:
        """Return the earliest transactions per account and value. Among ties, one is `first_use`.

        Each task drops later uses before the shuffle, so a value that a high-volume account uses
        frequently does not become a hot key.
        """
        window = Window.partitionBy("accountid", field).orderBy("transactiondate")
        ranked = transactions.where(non_empty(field)).withColumn(
            "rank", rank().over(window)
        )
        is_first_use = row_number().over(window) == 1
        return ranked.where("rank = 1").select(
            *key_cols, is_first_use.alias("first_use")
        )

    first_uses = {flag: find_first_uses(field) for field, flag in NOVELTY_FLAGS.items()}
    first_uses["new_device"] = materialize(first_uses["new_device"])
    default_flags = (
        when(non_empty(field), False).alias(flag)
        for field, flag in NOVELTY_FLAGS.items()
    )
    # On timestamp ties, transactions sort before first uses, so simultaneous uses are not counted.
    features = with_window_measures(
        transactions.select(*key_cols, *default_flags).unionByName(
            first_uses["new_device"], allowMissingColumns=True
        ),
        ["accountid"],
        ["transactiondate", "first_use", "transactionid"],
        known_devices=count_before(col("first_use")),
    ).where("first_use IS NULL")

    raised_flags = reduce(
        DataFrame.unionByName,
        (
            df.select("transactionid", lit(flag).alias("raised"))
            for flag, df in first_uses.items()
        ),
    )
    # Repartition explicitly: these rows compress so well that AQE would over-coalesce partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    flagged = features.repartition(num_partitions, "transactionid").join(
        raised_flags, "transactionid", "left"
    )
    return flagged.groupBy("transactionid").agg(
        first("accountid").alias("accountid"),
        *(
            F.max(col(flag) | col("raised").eqNullSafe(flag)).alias(flag)
            for flag in first_uses
        ),
        first("known_devices").alias("known_devices"),
    )


def merchant_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's review count, fraud count and fraud rate as of each transaction.

    Reviews and transactions are unioned into one timeline per merchant to avoid a range join.
    """
    store = read_table(spark, data_dir, "received_txns")
    transactions = materialize(
        current_transactions(store, "merchantid", "transactiondate").where(
            non_empty("merchantid")
        )
    )
    reviews = (
        read_table(spark, data_dir, "fraud_reviews")
        .where("is_fraud IS NOT NULL")
        .distinct()
        .join(transactions, "transactionid")
        .selectExpr("merchantid", "reviewed_at AS at", "review_id", "is_fraud")
    )
    dated_transactions = transactions.where("transactiondate IS NOT NULL")
    timeline = dated_transactions.withColumnRenamed(
        "transactiondate", "at"
    ).unionByName(reviews, allowMissingColumns=True)
    # Transactions have a null review_id, so they sort before reviews with the same timestamp.
    running_counts = with_window_measures(
        materialize(timeline),
        ["merchantid"],
        ["at", "review_id", "arrival_id"],
        known_reviews=count_before(col("review_id").isNotNull()),
        known_frauds=count_before(col("is_fraud")),
    )
    return running_counts.where("review_id IS NULL").selectExpr(
        "transactionid",
        "merchantid",
        "known_reviews",
        "known_frauds",
        "try_divide(known_frauds, known_reviews) AS fraud_rate",
    )
