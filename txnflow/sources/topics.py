"""Topic interfaces, and the Parquet and Kafka implementations that Spark reads directly."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from txnflow.session import configure
from txnflow.sources.tables import read_table, stream_table

DEFAULT_TOPIC = "bank_transactions"
MAX_BLOCK_MS = 5000


class TopicSource(Protocol):
    """A readable topic. Messages follow the `topic_messages` schema."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return all retained messages."""

    def read_stream(self, max_messages: int | None = None) -> DataFrame:
        """Stream from the earliest retained offset, with at most `max_messages` per micro-batch.

        Messages that expire before they are read are skipped.
        """


class Topic(TopicSource, Protocol):
    """A live, writable topic. Its messages also include `msg_headers`."""

    def append(
        self,
        messages: DataFrame,
        order: Sequence[str] = (),
        token: str | None = None,
        value: Column | None = None,
    ) -> None:
        """Publish `msg_value`, with `msg_key` and `msg_headers` if those columns exist.

        Messages with the same key go to the same partition. Offsets follow `order` within each
        key, or within each partition if there are no keys. `token` is an idempotency key that
        lets supporting topics ignore a duplicate append. `value` overrides `msg_value` and may
        be evaluated after the sort. Raises on failure.
        """

    def restore(self, messages: DataFrame) -> None:
        """Publish messages to their original `msg_partition`, ordered by `msg_offset`.

        A folder topic preserves offsets, including gaps. A broker assigns new ones.
        """

    def backlog(self, batch_size: int, last_serial: int | None) -> int | None:
        """Return the consumer lag in messages after the current micro-batch, or None if unknown.

        `batch_size` is the batch's message count and `last_serial` its maximum `msg_serial`,
        if any.
        """


def partition_for_key(key_col: str, num_partitions: int) -> Column:
    """Return the hash partition for a message key."""
    return pmod(xxhash64(key_col), lit(num_partitions))


@dataclass(frozen=True)
class RetainedTopic:
    """A read-only topic backed by the `topic_messages` table in a data directory.

    It is streamed in whole files, not in offset order. To limit the batch size or preserve
    ordering, restore it into a `FolderTopic`.
    """

    spark: SparkSession
    data_dir: str

    def read(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "topic_messages")

    def read_stream(self, max_messages: int | None = None) -> DataFrame:
        if max_messages is not None:
            raise ValueError(
                "a retained topic is streamed in whole files and cannot be capped"
            )
        return stream_table(self.spark, self.data_dir, "topic_messages")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the `spark-sql-kafka-0-10` package.

    An ordered append without keys uses the first `partitions` partitions. `options` are passed
    through to the connector, for example for authentication. Appends are at-least-once.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    partitions: int = 1
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        reader = configure(self.spark).read.format("kafka")
        return self.from_kafka(reader.options(**self.read_options()).load())

    def read_stream(self, max_messages: int | None = None) -> DataFrame:
        reader = configure(self.spark).readStream.format("kafka")
        return self.from_kafka(reader.options(**self.read_options(max_messages)).load())

    def append(
        self,
        messages: DataFrame,
        order: Sequence[str] = (),
        token: str | None = None,
        value: Column | None = None,
    ) -> None:
        if value is not None:
            messages = messages.withColumn("msg_value", value)
        # Keyed messages use Kafka's own partitioner, for consistency with other producers.
        needs_partition = order and "msg_key" not in messages.columns
        partition = (
            partition_for_key("msg_value", self.partitions) if needs_partition else None
        )
        self._write(self.to_kafka(messages, partition, order))

    def restore(self, messages: DataFrame) -> None:
        self._write(self.to_kafka(messages, col("msg_partition"), ["msg_offset"]))

    def backlog(self, batch_size: int, last_serial: int | None) -> int | None:
        """Return the consumer lag, based on the end offsets last fetched by an active query."""
        for query in self.spark.streams.active:
            progress = query.lastProgress
            for source in json.loads(progress.json)["sources"] if progress else ():
                if f"[{self.name}]" in source["description"] and source["latestOffset"]:
                    latest, consumed = (
                        source["latestOffset"][self.name],
                        source["endOffset"][self.name],
                    )
                    lag = sum(
                        end - consumed.get(part, end) for part, end in latest.items()
                    )
                    return max(0, lag - batch_size)
        return None

    def read_options(self, max_messages: int | None = None) -> dict[str, str]:
        rate_limit = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            # Allow multiple tasks to read a high-volume partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.max.block.ms": str(MAX_BLOCK_MS),
            **self.options,
        }

    @staticmethod
    def from_kafka(df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the library's message schema."""
        return df.selectExpr(
            "key AS msg_key",
            "value AS msg_value",
            "topic",
            "CAST(partition AS bigint) AS msg_partition",
            "offset AS msg_offset",
            "timestamp AS msg_timestamp",
            "timestampType AS timestamp_type",
            # Kafka allows duplicate header keys; keep the first occurrence.
            """map_from_entries(transform(
                filter(headers, (h, i) -> array_position(headers.key, h.key) = i + 1),
                h -> struct(h.key, CAST(h.value AS string)))) AS msg_headers""",
        )

    @staticmethod
    def to_kafka(
        messages: DataFrame, partition: Column | None, order: Sequence[str]
    ) -> DataFrame:
        """Map messages to the Kafka connector's schema.

        Kafka only guarantees ordering per producer, so an ordered write routes each `partition`
        (or each key, if no partition is given) to a single task.
        """
        if partition is not None:
            messages = messages.withColumn("_partition", partition.cast("int"))
        if order:
            shuffle_key = "msg_key" if partition is None else "_partition"
            # An explicit partition count prevents AQE from coalescing small partitions.
            num_tasks = int(
                messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            messages = messages.repartition(
                num_tasks, shuffle_key
            ).sortWithinPartitions(*order)
        columns = {
            "msg_key": "msg_key AS key",
            "msg_value": "msg_value AS value",
            "msg_headers": "CAST(map_entries(msg_headers)"
            " AS array<struct<key: string, value: binary>>) AS headers",
            "_partition": "_partition AS partition",
        }
        return messages.selectExpr(
            *(sql for c, sql in columns.items() if c in messages.columns)
        )

    def _write(self, df: DataFrame) -> None:
        df.write.format("kafka").options(**self.write_options()).save()
