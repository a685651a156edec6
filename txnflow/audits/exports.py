"""Core system export audits: column profiles, control totals and reconciliation with the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, struct

from txnflow.functions.dates import parse_timestamp
from txnflow.functions.text import non_empty
from txnflow.operators.codec import PUBLISH_ORDER_COLUMNS, decode
from txnflow.operators.validation import (
    enrich_and_validate,
    has_valid_numbers,
    is_publishable,
    to_typed_rows,
)
from txnflow.operators.versions import latest_per_key
from txnflow.plans.stages import recorded_profiles, read_raw_export_rows
from txnflow.record import EXPORT_FIELDS, select_fields
from txnflow.session import materialize
from txnflow.sources.tables import read_table

RECONCILED_FIELDS = ["accountid", "transactionamount", "merchantid"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string columns: nulls, blanks, padding, exact cardinality, length and top value."""
    frequencies_df = df.unpivot([], df.columns, "column_name", "value")
    frequencies_df = frequencies_df.groupBy("column_name", "value").agg(
        count("*").alias("n")
    )
    # Ensure every column gets an output row, even when the input is empty.
    placeholders_df = df.sparkSession.tvf.explode(lit(df.columns)).selectExpr(
        "col", "NULL", "0"
    )
    by_column = frequencies_df.union(placeholders_df).groupBy("column_name")
    return by_column.agg(
        expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        expr("sum(if(value = '', n, 0)) AS empty_count"),
        expr(r"sum(if(value <> btrim(value, ' \t'), n, 0)) AS padded_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
        expr("min_by(value, (-n, value)) FILTER (WHERE value <> '') AS top_value"),
        expr("max(if(value <> '', n, 0)) AS top_count"),
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 16 raw export columns to assess a source's data quality before using it."""
    exports_df = read_table(spark, data_dir, "export_rows")
    return profile_columns(
        exports_df.select(*(field.export_column for field in EXPORT_FIELDS))
    )


def ingest_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per export: rows read, dropped and published, and amount published.

    A published row is a duplicate unless it is the first with its ID across all exports. An export's
    duplicate count is therefore its published rows with an ID minus the IDs first seen in it.
    """
    validated_df = enrich_and_validate(
        read_raw_export_rows(spark, data_dir), recorded_profiles(spark, data_dir)
    )
    flagged_df = materialize(
        validated_df.select(
            "export_name",
            "row_id",
            "transactionid",
            "numbers.transactionamount",
            has_valid_numbers().alias("valid"),
            is_publishable().alias("published"),
            parse_timestamp(col("transactiondate")).isNull().alias("undated"),
        )
    )
    is_published_with_id = col("published") & non_empty("transactionid")
    totals_df = flagged_df.groupBy("export_name").agg(
        expr("count(*) AS rows_read"),
        expr("count_if(NOT valid) AS bad_number_rows"),
        expr("count_if(valid AND NOT published) AS failed_lookup_rows"),
        expr("count_if(published) AS published_rows"),
        expr("sum(if(published, transactionamount, 0D)) AS amount_total"),
        expr("count_if(published AND undated) AS undated_rows"),
        count_if(is_published_with_id).alias("identified"),
    )
    first_seen_counts_df = (
        flagged_df.where(is_published_with_id)
        .groupBy("transactionid")
        .agg(min_by("export_name", "row_id").alias("export_name"))
        .groupBy("export_name")
        .agg(count("*").alias("firsts"))
    )
    return (
        totals_df.join(first_seen_counts_df, "export_name", "left")
        .withColumn("repeated_rows", expr("identified - coalesce(firsts, 0)"))
        .drop("identified", "firsts")
    )


def reconcile_exports_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's latest export and topic versions, flagging any missing side."""
    exported_df = _latest_versions(
        to_typed_rows(read_raw_export_rows(spark, data_dir)), ["row_id"], "export"
    )
    messages_df = read_table(spark, data_dir, "topic_messages")
    records_df = decode(messages_df, select_fields("transactionid", *RECONCILED_FIELDS))
    published_df = _latest_versions(records_df, PUBLISH_ORDER_COLUMNS, "topic")
    return exported_df.join(published_df, "transactionid", "full").selectExpr(
        "transactionid",
        """CASE WHEN topic IS NULL THEN 'export_only' WHEN export IS NULL THEN 'topic_only'
                WHEN export = topic THEN 'match' ELSE 'mismatch' END AS status""",
        "coalesce(export_copies, 0) AS export_copies",
        "coalesce(topic_copies, 0) AS topic_copies",
        "export.transactionamount AS export_amount",
        "topic.transactionamount AS topic_amount",
    )


def _latest_versions(df: DataFrame, order_by: list[str], side: str) -> DataFrame:
    versions_df = df.where(non_empty("transactionid")).select(
        "transactionid", *order_by, struct(*RECONCILED_FIELDS).alias(side)
    )
    return latest_per_key(
        versions_df, ["transactionid"], order_by, **{f"{side}_copies": count("*")}
    )
