"""Routing of late-arriving messages, based on each partition's maximum event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_diff

from txnflow.operators.codec import POSITION_COLUMNS, decode
from txnflow.operators.ordering import max_before, with_window_measures
from txnflow.record import names
from txnflow.session import materialize
from txnflow.sources.batch_tables import BatchTable
from txnflow.streaming.jobs import StreamJob, to_batches
from txnflow.streaming.replay import replay_with_restarts


def late_routing_job(
    messages: DataFrame, folder: str, allowed: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Route records with an event time to `<folder>/timely` or `<folder>/late` (the job's output).

    A record is late if its event time is more than `allowed` before `high_mark`, the maximum
    event time at earlier offsets in its partition. Unlike Spark's watermark, this high-water mark
    is updated per message, so results do not depend on batch boundaries. Batches must arrive in
    offset order.
    """
    spark = messages.sparkSession
    late, on_time, watermarks = (
        BatchTable(spark, f"{folder}/{t}") for t in ("late", "timely", "marks")
    )
    records = (
        decode(messages)
        .where("transactiondate IS NOT NULL")
        .select(*POSITION_COLUMNS, *names())
    )
    watermarks.declare("msg_partition bigint, transactiondate timestamp")
    on_time.declare(records.schema)
    late.declare(
        f"{records.schema.toDDL()}, high_mark timestamp, seconds_behind bigint"
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        # Previous high-water marks have a null offset, so they sort first in their partition.
        rows = materialize(
            batch.unionByName(
                watermarks.last_before(batch_id), allowMissingColumns=True
            )
        )
        event_time = col("transactiondate")
        with_high_mark = materialize(
            with_window_measures(
                rows,
                ["msg_partition"],
                ["msg_offset"],
                high_mark=max_before(event_time),
            ).where("msg_offset IS NOT NULL")
        )
        is_late = coalesce(event_time + allowed < col("high_mark"), lit(False))
        lateness = timestamp_diff("SECOND", event_time, "high_mark")
        late.append(
            with_high_mark.where(is_late).withColumn("seconds_behind", lateness),
            batch_id,
        )
        on_time.append(with_high_mark.where(~is_late).drop("high_mark"), batch_id)
        new_watermarks = rows.groupBy("msg_partition").agg(
            F.max(event_time).alias("transactiondate")
        )
        watermarks.append(new_watermarks, batch_id)

    return to_batches(records, folder, route_batch, late.read)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained messages over an hour late within their partition, with their lateness."""
    return replay_with_restarts(spark, data_dir, late_routing_job).select(
        *POSITION_COLUMNS,
        "transactionid",
        "transactiondate",
        "high_mark",
        "seconds_behind",
    )
