"""Request log audits: lost messages, consumer lag, receiver health and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
    timestamp_diff,
    to_date,
)

from txnflow.operators.codec import POSITION_COLUMNS
from txnflow.operators.joins import prepare_lookup
from txnflow.operators.ordering import count_before, with_window_measures
from txnflow.operators.quantiles import percentiles, value_counts
from txnflow.operators.ranges import aggregate_covering_ranges
from txnflow.session import materialize
from txnflow.sources.tables import read_table

SUCCEEDED = "(http_status < 400) IS TRUE"


def get_delivery_status(messages_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Derive each message's `attempts`, `successes`, `first_delivered_at` and `status` from the log."""
    requests_df = _deduplicate_requests(
        log_df, "msg_partition", "first_offset", "last_offset"
    ).selectExpr(
        "*",
        "1 AS attempts",
        "int(succeeded) AS successes",
        "if(succeeded, sent_at, NULL) AS first_delivered_at",
    )
    deliveries_df = aggregate_covering_ranges(
        messages_df.select(*POSITION_COLUMNS),
        requests_df,
        keys=["msg_partition"],
        at="msg_offset",
        first="first_offset",
        last="last_offset",
        attempts=F.sum,
        successes=F.sum,
        first_delivered_at=F.min,
    )
    status_expr = """CASE WHEN attempts = 0 THEN 'pending' WHEN successes = 0 THEN 'lost'
                     WHEN successes = 1 THEN 'once' ELSE 'repeated' END"""
    return deliveries_df.fillna(0, ["attempts", "successes"]).withColumn(
        "status", expr(status_expr)
    )


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's attempts, successes and status (pending, lost, once or repeated)."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    return get_delivery_status(messages_df, read_table(spark, data_dir, "delivery_log"))


def delivery_latency_daily(
    spark: SparkSession, data_dir: str, target_seconds: int = 3600
) -> DataFrame:
    """Compute delivered message counts and delivery latency per publication day.

    Percentiles are exact. Latency is in whole seconds, up to a message's first successful request.
    """
    messages_df = read_table(spark, data_dir, "topic_messages")
    deliveries_df = get_delivery_status(
        messages_df, read_table(spark, data_dir, "delivery_log")
    )
    latency_counts_df = materialize(
        messages_df.join(deliveries_df, POSITION_COLUMNS)
        .groupBy(
            to_date("msg_timestamp").alias("published_day"),
            timestamp_diff("SECOND", "msg_timestamp", "first_delivered_at").alias(
                "value"
            ),
        )
        .agg(count("*").alias("weight"))
    )
    totals_df = latency_counts_df.groupBy("published_day").agg(
        expr("sum(weight) AS messages"),
        expr("sum(if(value IS NULL, 0, weight)) AS delivered"),
        expr(f"sum(if(value <= {target_seconds}, weight, 0)) AS within_target"),
    )
    percentile_levels = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
    percentiles_df = percentiles(
        latency_counts_df.where("value IS NOT NULL"),
        ["published_day"],
        **percentile_levels,
    )
    return totals_df.join(percentiles_df, "published_day", "left")


def consumer_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day consumer lag, in messages, for each partition.

    All windows run over one row per partition and day. Messages join only on their own day and
    are grouped by the days on which they remain unsent, which avoids a cross join with all days.
    """
    keys = ["msg_partition", "lag_day"]
    messages_df = read_table(spark, data_dir, "topic_messages")
    messages_df = messages_df.withColumn("lag_day", to_date("msg_timestamp"))
    sent_df = read_table(spark, data_dir, "delivery_log").where(SUCCEEDED)
    sent_df = sent_df.select(
        "msg_partition", to_date("sent_at").alias("lag_day"), "last_offset"
    )

    running_window = Window.partitionBy("msg_partition").orderBy("lag_day")
    forward_window = running_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    daily_offsets_df = materialize(
        messages_df.select(*keys, "msg_offset")
        .unionByName(sent_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("msg_offset").alias("published"), F.max("last_offset").alias("sent"))
        .withColumn("end_offset", F.max("published").over(running_window))
        .withColumn("sent_offset", F.max("sent").over(running_window))
        .where("published IS NOT NULL")
        .drop("published", "sent")
    )
    day_end_offsets = collect_list(struct("lag_day", "sent_offset")).over(
        forward_window
    )
    offset_lookup_df = prepare_lookup(
        daily_offsets_df.select(*keys, day_end_offsets.alias("day_ends"))
    )

    unsent_days_expr = (
        "filter(day_ends, d -> (msg_offset <= d.sent_offset) IS NOT TRUE).lag_day"
    )
    lag_df = (
        messages_df.join(offset_lookup_df, keys)
        .where("(msg_offset <= day_ends[0].sent_offset) IS NOT TRUE")
        .groupBy("msg_partition", expr(unsent_days_expr).alias("unsent"))
        .agg(count("*").alias("messages"), F.min("msg_timestamp").alias("oldest"))
        .withColumn("lag_day", explode("unsent"))
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("lag_messages"),
            F.min("oldest").alias("oldest_waiting"),
        )
    )
    return daily_offsets_df.join(lag_df, keys, "left").fillna(0, ["lag_messages"])


def delivery_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request outcomes, record counts and exact response-time percentiles."""
    log_df = read_table(spark, data_dir, "delivery_log")
    requests_df = _deduplicate_requests(
        log_df, "batch_id", "record_count", "elapsed_ms"
    )
    requests_df = materialize(requests_df.withColumn("sent_day", to_date("sent_at")))
    totals_df = requests_df.groupBy("sent_day").agg(
        expr("count(*) AS requests"),
        expr("count_if(succeeded) AS succeeded"),
        expr("count_if(http_status >= 400) AS refused"),
        expr("count_if(http_status IS NULL) AS unanswered"),
        expr("count(DISTINCT batch_id) AS batches"),
        expr("sum(if(succeeded, record_count, 0)) AS records_accepted"),
        expr("sum(if(succeeded, 0, record_count)) AS records_failed"),
    )
    latency_counts_df = value_counts(requests_df, ["sent_day"], "elapsed_ms")
    return totals_df.join(
        percentiles(latency_counts_df, ["sent_day"], p50_ms=50, p95_ms=95),
        "sent_day",
        "left",
    )


def receiver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failed requests per partition, with its recovery time.

    Uses gaps-and-islands grouping: the failures in a run and the success that ends it share the
    same count of preceding successes.
    """
    log_df = read_table(spark, data_dir, "delivery_log")
    requests_df = with_window_measures(
        materialize(_deduplicate_requests(log_df, "msg_partition", "record_count")),
        ["msg_partition"],
        ["sent_at", "request_id"],
        run=count_before(col("succeeded")),
    )
    failed_filter = "FILTER (WHERE NOT succeeded)"
    runs_df = requests_df.groupBy("msg_partition", "run").agg(
        expr(
            f"min_by(request_id, (sent_at, request_id)) {failed_filter} AS first_request_id"
        ),
        expr(f"min(sent_at) {failed_filter} AS started_at"),
        expr(f"max(sent_at) {failed_filter} AS last_failed_at"),
        expr("max(sent_at) FILTER (WHERE succeeded) AS recovered_at"),
        expr(f"count(*) {failed_filter} AS failed_requests"),
        expr(f"sum(record_count) {failed_filter} AS failed_records"),
    )
    return runs_df.where("failed_requests > 0").drop("run")


def _deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate logged requests and add `succeeded`. Rows sharing a request_id are duplicates."""
    requests_df = log_df.select(
        "request_id", "sent_at", "http_status", *columns
    ).distinct()
    return requests_df.withColumn("succeeded", expr(SUCCEEDED))
