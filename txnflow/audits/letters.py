"""Audit of the dead-letter backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from txnflow.functions.text import non_empty
from txnflow.operators.joins import prepare_lookup
from txnflow.operators.letters import explode_dead_letters, parse_dead_letters
from txnflow.session import materialize
from txnflow.sources.tables import read_table


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters, and their records still missing from the receiver, per failure day.

    Use this to preview the effect of a redrive. A record is counted once per dead letter.
    """
    dead_letters_df = read_table(spark, data_dir, "dead_letters").dropDuplicates(
        ["letter_id"]
    )
    dead_letters_df = materialize(
        parse_dead_letters(dead_letters_df).withColumn(
            "failed_day", to_date("failed_at")
        )
    )
    received_df = read_table(spark, data_dir, "received_txns").where(
        non_empty("transactionid")
    )
    records_df = explode_dead_letters(dead_letters_df).select(
        "failed_day", "transactionid"
    )
    # The dead-letter table is much smaller than the store, so filter the store by its IDs first.
    matched_df = received_df.join(
        prepare_lookup(records_df.select("transactionid").distinct()), "transactionid"
    )
    stored_ids_df = prepare_lookup(
        matched_df.selectExpr("transactionid", "true AS is_stored").distinct()
    )

    record_counts_df = (
        records_df.join(stored_ids_df, "transactionid", "left")
        .groupBy("failed_day")
        .agg(
            expr("count(*) AS records"),
            expr("count_if((transactionid <> '') IS NOT TRUE) AS without_id"),
            expr("count(is_stored) AS already_stored"),
            expr(
                "count_if(transactionid <> '' AND is_stored IS NULL) AS still_missing"
            ),
        )
    )
    totals_df = dead_letters_df.groupBy("failed_day").agg(
        expr("count(*) AS letters"),
        expr("count_if(records IS NULL) AS unreadable_letters"),
    )
    return totals_df.join(record_counts_df, "failed_day", "left").fillna(0)
