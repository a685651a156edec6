"""Individual ingest and relay stages, run on stored data so their output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnflow.functions.dates import format_iso, parse_timestamp
from txnflow.operators.codec import POSITION_COLUMNS, decode, encode, message_text
from txnflow.operators.delivery import request_payloads
from txnflow.operators.profiles import (
    PROFILE_COLUMNS,
    ProfilePool,
    RecordedProfiles,
    parse_profiles,
)
from txnflow.operators.repair import repair
from txnflow.operators.validation import normalize_columns, to_typed_rows
from txnflow.record import EXPORT_FIELDS, names
from txnflow.sources.tables import read_table


def read_raw_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored export rows as strings, with columns renamed to the record's field names."""
    return normalize_columns(read_table(spark, data_dir, "export_rows"))


def recorded_profiles(spark: SparkSession, data_dir: str) -> RecordedProfiles:
    """Return a profile source that replays the responses recorded for the stored export rows."""
    return RecordedProfiles(read_table(spark, data_dir, "profile_responses"))


def type_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five numeric export columns, keeping only rows where all five are valid."""
    return to_typed_rows(read_raw_export_rows(spark, data_dir)).select(
        "row_id", *names(EXPORT_FIELDS)
    )


def parse_profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each profile lookup and, if it is 'ok', the four profile fields."""
    return parse_profiles(
        read_table(spark, data_dir, "profile_responses").select("row_id", "body")
    )


def export_dates_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's dates as timestamps and as the ISO strings sent to the receiver."""
    date_columns = [field.name for field in EXPORT_FIELDS if field.type == "timestamp"]
    return (
        read_raw_export_rows(spark, data_dir)
        .select(
            "row_id", *(parse_timestamp(col(name)).alias(name) for name in date_columns)
        )
        .withColumns({f"{name}_iso": format_iso(col(name)) for name in date_columns})
    )


def enrich_profiles(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign each export row a profile from the pool. Resent rows get the same profile."""
    pool = ProfilePool(read_table(spark, data_dir, "profile_responses"), seed=seed)
    enriched_df = pool.attach(read_raw_export_rows(spark, data_dir))
    return enriched_df.select("row_id", "transactionid", *PROFILE_COLUMNS)


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored record as a JSON message, for use without a broker."""
    messages_df = encode(read_table(spark, data_dir, "received_txns"))
    return messages_df.select("arrival_id", message_text().alias("message"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode retained messages into typed records, flagging any that do not fully parse."""
    records_df = decode(read_table(spark, data_dir, "topic_messages"))
    return records_df.selectExpr(
        *POSITION_COLUMNS, *names(), "fault IS NOT NULL AS is_corrupt"
    )


def repair_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair retained messages and return those with at least one recovered field."""
    records_df = repair(decode(read_table(spark, data_dir, "topic_messages")))
    return records_df.where("repaired_fields <> ''").select(
        *POSITION_COLUMNS, *names(), "repaired_fields"
    )


def build_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch retained messages into request bodies, one per partition and range of 1,000 offsets."""
    return request_payloads(decode(read_table(spark, data_dir, "topic_messages")))
