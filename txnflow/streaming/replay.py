"""Replay the retained topic through streaming jobs to backfill output or test changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size

from txnflow.operators.joins import prepare_lookup
from txnflow.session import new_scratch_path
from txnflow.sources.folder_topic import FolderTopic
from txnflow.sources.topics import RetainedTopic
from txnflow.streaming.jobs import StreamJob

MIN_SEGMENT_ROWS = 1000
BULK_SEGMENT_ROWS = 250_000
SEGMENTS_PER_CORE = 4

# Builds a job from a stream of messages and a folder.
JobBuilder = Callable[[DataFrame, str], StreamJob]


def create_scratch_topic(
    spark: SparkSession, num_partitions: int = 1, segment_rows: int = BULK_SEGMENT_ROWS
) -> FolderTopic:
    """Create an empty topic in the shared scratch directory."""
    path = new_scratch_path(spark, "topic")
    return FolderTopic(
        spark, path, partitions=num_partitions, segment_rows=segment_rows
    )


def create_sized_topic(messages: DataFrame, num_batches: int) -> FolderTopic:
    """Create a scratch topic with segments sized to use all cores in each of `num_batches`."""
    spark = messages.sparkSession
    rows_per_task = messages.count() // (
        num_batches * spark.sparkContext.defaultParallelism
    )
    return create_scratch_topic(
        spark, segment_rows=min(max(rows_per_task, MIN_SEGMENT_ROWS), BULK_SEGMENT_ROWS)
    )


def bulk_batch_limit(topic: FolderTopic) -> int:
    """Return a micro-batch message limit that uses the whole cluster to process a backlog."""
    return (
        topic.segment_rows
        * SEGMENTS_PER_CORE
        * topic.spark.sparkContext.defaultParallelism
    )


def restore_to_scratch_topic(
    messages: DataFrame, num_batches: int
) -> tuple[FolderTopic, int]:
    """Restore `messages` into a scratch topic.

    Return the topic and a batch size limit that yields roughly `num_batches` or more batches.
    """
    topic = create_sized_topic(messages, num_batches)
    topic.restore(messages)
    batch_size = topic.segment_rows * max(
        1, topic.published() // (topic.segment_rows * num_batches)
    )
    return topic, min(batch_size, bulk_batch_limit(topic))


def split_at_offsets(
    messages: DataFrame, boundaries: Column, num_splits: int
) -> list[DataFrame]:
    """Split each partition into `num_splits` offset ranges.

    `boundaries` is an aggregate expression giving the offsets at which a new range starts.
    """
    lookup = prepare_lookup(
        messages.groupBy("msg_partition").agg(boundaries.alias("_cuts"))
    )
    split_index = size(
        F.filter("_cuts", lambda boundary: boundary <= col("msg_offset"))
    )
    joined = messages.join(lookup, "msg_partition")
    return [joined.where(split_index == i).drop("_cuts") for i in range(num_splits)]


def split_evenly(messages: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split each partition into `num_splits` offset ranges with roughly equal message counts."""
    if num_splits == 1:
        return [messages]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    return split_at_offsets(
        messages, percentile_approx("msg_offset", quantiles, 100), num_splits
    )


def replay(spark: SparkSession, data_dir: str, build_job: JobBuilder) -> DataFrame:
    """Stream the retained topic directly through a job that does not depend on message order."""
    return build_job(
        RetainedTopic(spark, data_dir).read_stream(), new_scratch_path(spark, "replay")
    ).drain()


def replay_with_restarts(
    spark: SparkSession, data_dir: str, build_job: JobBuilder, runs: int = 2
) -> DataFrame:
    """Replay the retained topic in offset order, restarting the job between splits."""
    messages = RetainedTopic(spark, data_dir).read()
    topic = create_sized_topic(messages, runs)
    job = build_job(
        topic.read_stream(bulk_batch_limit(topic)), new_scratch_path(spark, "replay")
    )
    for split in split_evenly(messages, runs):
        topic.restore(split)
        job.run()
    return job.read()
