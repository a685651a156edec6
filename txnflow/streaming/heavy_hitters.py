"""Streaming heavy-hitter detection with bounded state."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc

from txnflow.functions.text import non_empty
from txnflow.operators.codec import decode
from txnflow.operators.ordering import top_n_per_group
from txnflow.record import select_fields
from txnflow.sources.batch_tables import BatchTable
from txnflow.streaming.jobs import StreamJob, to_batches
from txnflow.streaming.replay import replay

TRACKED_FIELDS = ("accountid", "deviceid", "ipaddress", "merchantid")


def heavy_hitters_job(
    messages: DataFrame,
    folder: str,
    fields: Sequence[str] = TRACKED_FIELDS,
    share: float = 0.01,
) -> StreamJob:
    """Report each value that accounts for at least `share` of a field's n non-empty values.

    Each micro-batch is merged into a per-field Misra-Gries summary; see Agarwal et al.,
    "Mergeable summaries" (PODS 2012). Counts are never overestimated, and are underestimated
    by less than `share * n / 4` regardless of batch boundaries.
    """
    num_counters = math.ceil(4 / share)
    summaries = BatchTable(messages.sparkSession, f"{folder}/summaries")
    # The row with a null field_value holds the field's exact total.
    summaries.declare("field_name string, field_value string, messages bigint")

    def merge_batch(values: DataFrame, batch_id: int) -> None:
        increments = values.selectExpr(
            "field_name", "explode(array(field_value, NULL))", "1L"
        )
        summaries.append(
            _prune_counters(
                summaries.last_before(batch_id).union(increments), num_counters
            ),
            batch_id,
        )

    def read_heavy_hitters() -> DataFrame:
        total = F.max("messages").over(Window.partitionBy("field_name"))
        return (
            summaries.last()
            .withColumn("field_messages", total)
            .where(
                f"field_value IS NOT NULL AND messages >= {0.75 * share} * field_messages"
            )
            .withColumnRenamed("messages", "estimated_messages")
        )

    values = decode(messages, select_fields(*fields)).unpivot(
        [], list(fields), "field_name", "field_value"
    )
    return to_batches(
        values.where(non_empty("field_value")), folder, merge_batch, read_heavy_hitters
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts, devices, IPs and merchants make up 1%+ of the retained topic."""
    return replay(spark, data_dir, heavy_hitters_job)


def _prune_counters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Keep each field's total and its top counters, decremented by the largest evicted count."""
    summed = counts.groupBy("field_name", "field_value").agg(
        F.sum("messages").alias("messages")
    )
    order = [desc("messages"), asc_nulls_first("field_value")]
    top_counts = top_n_per_group(
        summed, ["field_name"], order, num_counters + 2, "rank"
    )
    cutoff = f"max(if(rank = {num_counters + 2}, messages, 0)) OVER (PARTITION BY field_name)"
    return top_counts.selectExpr(
        "field_name",
        "field_value",
        f"messages - if(field_value IS NULL, 0, {cutoff}) AS messages",
    ).where("messages > 0")
