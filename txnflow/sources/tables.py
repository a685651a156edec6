"""Schemas and readers for each pipeline stage's Parquet table, stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.record import EXPORT_FIELDS, typed_schema
from txnflow.session import configure

_EXPORT_COLUMNS = ", ".join(f"{field.export_column} string" for field in EXPORT_FIELDS)

SCHEMAS = {
    # Raw CSV files delivered by branches.
    "export_files": "file_id bigint, file_name string, arrived_at timestamp, content string",
    # The core system's CSV rows, parsed into string columns; row_id follows file order.
    "export_rows": f"row_id bigint, export_name string, {_EXPORT_COLUMNS}",
    # The profile service's response for each export row.
    "profile_responses": "row_id bigint, http_status int, body string",
    # Messages retained in the topic.
    "topic_messages": (
        "msg_key binary, msg_value binary, topic string, msg_partition bigint, "
        "msg_offset bigint, msg_timestamp timestamp, timestamp_type int"
    ),
    # The transaction store: every received record, including redeliveries and corrections.
    "received_txns": f"arrival_id bigint, received_at timestamp, {typed_schema()}",
    # Delivery requests, each covering a range of topic offsets.
    "delivery_log": (
        "request_id bigint, batch_id bigint, msg_partition bigint, first_offset bigint, "
        "last_offset bigint, record_count int, sent_at timestamp, http_status int, elapsed_ms int"
    ),
    # Bodies of failed requests.
    "dead_letters": "letter_id bigint, failed_at timestamp, http_status int, body string",
    # Analysts' fraud review decisions.
    "fraud_reviews": (
        "review_id bigint, transactionid string, reviewed_at timestamp, is_fraud boolean"
    ),
}

BATCH_BYTES_PER_CORE = 256 << 20


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of table `name`."""
    return configure(spark).read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_path(spark, f"{data_dir}/{name}.parquet", name)


def stream_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the schema of table `name`.

    Micro-batches consist of whole files and scale with cluster size. Row order is not guaranteed.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table `name` directly from `data_dir`."""
    # File sources require a directory or a glob; the braces let the path match a single file too.
    return stream_path(spark, f"{data_dir}/{{{name}}}.parquet", name)
