"""Dry runs of the ingest variants, using stored export rows and recorded profile responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from txnflow.operators.bookmarks import Bookmarks
from txnflow.operators.budget import validate_within_budget
from txnflow.operators.codec import decode_wire_records
from txnflow.operators.validation import enrich_and_validate, get_rejected_rows
from txnflow.plans.ingest import make_parquet_appender, publish, publish_missing
from txnflow.plans.stages import recorded_profiles, read_raw_export_rows
from txnflow.session import new_scratch_path, write_table
from txnflow.sources.topics import RetainedTopic
from txnflow.streaming.replay import create_scratch_topic

DAILY_BUDGET = 60
EXPORT_ORDER = ["export_name", "row_id"]


def ingest_daily_budget_runs(
    spark: SparkSession, data_dir: str, days: int = 2, budget: int = DAILY_BUDGET
) -> DataFrame:
    """Simulate daily ingests with a message budget and return the published records.

    Each run reads every export from its first row, so the same rows are published every day.
    """
    raw_df = read_raw_export_rows(spark, data_dir)
    profiles = recorded_profiles(spark, data_dir)
    topic = create_scratch_topic(spark)
    write_rejects = make_parquet_appender(new_scratch_path(spark, "rejects"))
    for _ in range(days):
        validated_df = validate_within_budget(raw_df, profiles, budget, *EXPORT_ORDER)
        publish(validated_df, topic, write_rejects)
    return decode_wire_records(topic.read())


def ingest_budget_continued(
    spark: SparkSession, data_dir: str, days: int = 2, budget: int = DAILY_BUDGET
) -> DataFrame:
    """Simulate incremental daily ingests with a message budget and return the published records.

    Each run resumes from the previous run's bookmarks.
    """
    raw_df = read_raw_export_rows(spark, data_dir)
    profiles = recorded_profiles(spark, data_dir)
    topic = create_scratch_topic(spark)
    write_rejects = make_parquet_appender(new_scratch_path(spark, "rejects"))
    bookmarks = Bookmarks(spark, new_scratch_path(spark, "bookmarks"), *EXPORT_ORDER)
    for _ in range(days):
        validated_df = validate_within_budget(
            bookmarks.remaining(raw_df), profiles, budget, *EXPORT_ORDER
        )
        publish(validated_df, topic, write_rejects)
        bookmarks.advance(validated_df)
    return decode_wire_records(topic.read())


def ingest_resume_unpublished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ingest twice on a copy of the retained topic and return the new records.

    Publishing is idempotent, so the second run adds no messages.
    """
    raw_df = read_raw_export_rows(spark, data_dir)
    profiles = recorded_profiles(spark, data_dir)
    topic = create_scratch_topic(spark)
    topic.restore(RetainedTopic(spark, data_dir).read())
    retained_count = topic.published()
    write_rejects = make_parquet_appender(new_scratch_path(spark, "rejects"))
    for _ in range(2):
        publish_missing(raw_df, topic, profiles, ["row_id"], write_rejects)
    return decode_wire_records(topic.read().where(col("msg_serial") >= retained_count))


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows and return one row per validation error to be fixed upstream."""
    rejected_df = get_rejected_rows(
        enrich_and_validate(
            read_raw_export_rows(spark, data_dir), recorded_profiles(spark, data_dir)
        )
    )
    return write_table(rejected_df, new_scratch_path(spark, "rejects")).select(
        "row_id", inline("faults")
    )
