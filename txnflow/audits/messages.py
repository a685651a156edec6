"""Topic audits: required fields, schema drift, late data, resends and offset gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    struct,
    to_date,
    transform,
    when,
)

from txnflow.functions.dates import seconds_between
from txnflow.functions.documents import json_type, parse_json
from txnflow.functions.expressions import pushdown_barrier
from txnflow.functions.text import non_empty
from txnflow.operators.codec import (
    POSITION_COLUMNS,
    PUBLISH_ORDER_COLUMNS,
    content_hash,
    decode,
    message_text,
)
from txnflow.operators.ordering import max_before, previous_row, with_window_measures
from txnflow.record import EXPORT_FIELDS, FIELDS, Field, names, select_fields
from txnflow.session import materialize
from txnflow.sources.tables import read_table

FINDINGS = (
    "not_object",
    "key_absent",
    "json_null",
    "unreadable",
    "empty_text",
    "valid",
)
# A minute, ten minutes, an hour, a day, a week and thirty days.
ALLOWANCE_SECONDS = (60, 600, 3600, 86_400, 604_800, 2_592_000)


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid messages and violations by type for each of the 20 required fields."""
    # Only messages with a null field need their raw JSON parsed again to find the cause.
    schema = "struct<" + ", ".join(f"{name}: variant" for name in names()) + ">"
    has_null_field = expr(" OR ".join(f"{name} IS NULL" for name in names()))
    raw_fields = pushdown_barrier(
        when(has_null_field, parse_json(message_text(), schema))
    )
    records_df = decode(read_table(spark, data_dir, "topic_messages")).withColumn(
        "raw", raw_fields
    )
    # There are few distinct patterns of findings, so aggregate before exploding them.
    by_pattern = records_df.groupBy(
        array(*map(_classify_field, FIELDS)).alias("findings")
    )
    counts_df = by_pattern.count().select(
        posexplode("findings").alias("place", "finding"), "count"
    )
    fields_df = spark.tvf.posexplode(lit(names())).toDF("place", "field_name")
    return (
        fields_df.join(counts_df, "place", "left")
        .groupBy("field_name", (col("place") + 1).alias("field_no"))
        .agg(
            *(
                expr(f"sum(if(finding = '{name}', count, 0)) AS {name}")
                for name in FINDINGS
            )
        )
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level keys and JSON types producers send, flagging keys in the record schema."""
    entries = map_entries(parse_json(message_text(), "map<string, variant>"))
    message_schema = transform(
        entries,
        lambda entry: struct(
            entry["key"].alias("key"), schema_of_variant(entry["value"]).alias("kind")
        ),
    )
    schemas_df = (
        read_table(spark, data_dir, "topic_messages")
        .select(pushdown_barrier(message_schema).alias("shape"), "msg_timestamp")
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )
    # A duplicate key within a message is counted once, using its last value.
    is_last_occurrence = (
        "size(shape) - array_position(reverse(shape.key), member.key) = place"
    )
    return (
        schemas_df.select("*", posexplode("shape").alias("place", "member"))
        .where(is_last_occurrence)
        .groupBy(
            col("member.key").alias("json_key"),
            json_type(col("member.kind")).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_known", col("json_key").isin(names()))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each partition, which the relay silently skips."""
    positions_df = read_table(spark, data_dir, "topic_messages").select(
        *PUBLISH_ORDER_COLUMNS
    )
    with_previous_df = with_window_measures(
        positions_df,
        ["msg_partition"],
        ["msg_offset"],
        lower=previous_row("msg_offset", "msg_timestamp"),
    )
    return with_previous_df.where("msg_offset > lower.msg_offset + 1").selectExpr(
        "msg_partition",
        "lower.msg_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - lower.msg_offset - 1 AS missing_offsets",
        "lower.msg_timestamp AS time_before",
        "msg_timestamp AS time_after",
    )


def lateness_by_allowance(
    spark: SparkSession, data_dir: str, allowances: Sequence[int] = ALLOWANCE_SECONDS
) -> DataFrame:
    """Count the messages per partition that each candidate watermark delay could drop.

    A message is late if its event time trails the maximum event time at lower offsets by more
    than the allowed lateness. Messages without an event time are excluded.
    """
    records_df = decode(
        read_table(spark, data_dir, "topic_messages"), select_fields("transactiondate")
    )
    event_times_df = with_window_measures(
        materialize(records_df.select(*POSITION_COLUMNS, "transactiondate").dropna()),
        ["msg_partition"],
        ["msg_offset"],
        high_mark=max_before(col("transactiondate")),
    )
    lateness_seconds = seconds_between("transactiondate", "high_mark")
    late_counts = (
        struct(
            lit(allowance).alias("allowance_seconds"),
            count_if(lateness_seconds > allowance).alias("late_messages"),
        )
        for allowance in allowances
    )
    return (
        event_times_df.groupBy("msg_partition")
        .agg(count("*").alias("messages"), array(*late_counts).alias("outcomes"))
        .select("msg_partition", "messages", inline("outcomes"))
        .withColumn("late_share", col("late_messages") / col("messages"))
    )


def resend_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new transactions, corrections and resends per day.

    Each transaction and each of its versions is aggregated to its first publication day. This
    avoids pairwise comparison of duplicates, however many there are.
    """
    records_df = decode(read_table(spark, data_dir, "topic_messages"), EXPORT_FIELDS)
    messages_df = materialize(
        records_df.where(non_empty("transactionid")).select(
            "transactionid",
            content_hash().alias("digest"),
            to_date("msg_timestamp").alias("published_day"),
        )
    )
    first_day = F.min("published_day").alias("published_day")
    versions_df = messages_df.groupBy("transactionid", "digest").agg(first_day)
    transactions_df = messages_df.groupBy("transactionid").agg(first_day)

    def count_by_day(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("published_day").agg(count("*").alias(alias))

    return (
        count_by_day(messages_df, "messages")
        .join(count_by_day(versions_df, "versions"), "published_day", "left")
        .join(
            count_by_day(transactions_df, "new_transactions"), "published_day", "left"
        )
        .fillna(0)
        .selectExpr(
            "published_day",
            "messages",
            "new_transactions",
            "versions - new_transactions AS corrections",
            "messages - versions AS resends",
        )
    )


def _classify_field(field: Field) -> Column:
    is_empty = f"{field.name} = ''" if field.type == "string" else "false"
    return expr(
        f"""CASE WHEN {field.name} IS NOT NULL THEN if({is_empty}, 'empty_text', 'valid')
                 WHEN raw IS NULL THEN 'not_object'
                 WHEN raw.{field.name} IS NULL THEN 'key_absent'
                 WHEN is_variant_null(raw.{field.name}) THEN 'json_null'
                 ELSE 'unreadable' END"""
    )
