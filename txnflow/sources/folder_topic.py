"""A topic backed by a directory of Parquet files, for use without a message broker."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from txnflow.functions.expressions import nested_literal
from txnflow.session import configure, pin_partitioning
from txnflow.sources.manifests import READ_OPTIONS, ManifestLog
from txnflow.sources.topics import DEFAULT_TOPIC, partition_for_key

SEGMENT_ROWS = 1000

_SEGMENT_SCHEMA = (
    "msg_key binary, msg_value binary, msg_partition bigint, msg_offset bigint, "
    "msg_timestamp timestamp, msg_headers map<string, string>, msg_serial bigint"
)
# Spark part file names contain the task index, followed by the file index within that task.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


@dataclass
class _TopicTotals:
    """Cumulative topic stats, including expired messages. `ends` is each partition's next offset."""

    messages: int = 0
    largest_segment: int = 0
    ends: dict[str, int] = field(default_factory=dict)


class FolderTopic:
    """A `Topic` stored as Parquet segment files of at most `segment_rows` messages each.

    Tasks number and write their own messages using per-task row counts, and a single manifest
    commits all files of an append. Each message also has `msg_serial`, a topic-wide sequence number
    that determines streaming read order. Only one job may append at a time. Retention is managed
    externally: files or append directories under `<path>/segments` may be deleted, oldest first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        partitions: int = 1,
        segment_rows: int = SEGMENT_ROWS,
    ):
        if partitions < 1 or segment_rows < 1:
            raise ValueError("partitions and segment_rows must be at least 1")
        self.spark = configure(spark)
        self.path = path
        self.name = name
        self.partitions = partitions
        self.segment_rows = segment_rows
        self._log = ManifestLog(spark, path)

    def published(self) -> int:
        """Return the total number of published messages, including expired ones."""
        return self._totals().messages

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(_SEGMENT_SCHEMA).options(**READ_OPTIONS)
        return self._with_envelope(reader.parquet(self._log.data_path))

    def read_stream(self, max_messages: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(_SEGMENT_SCHEMA).options(**READ_OPTIONS)
        if max_messages is not None:
            max_rows = max(self.segment_rows, self._totals().largest_segment)
            if max_messages < max_rows:
                raise ValueError(
                    f"segments of {max_rows} messages exceed the cap of {max_messages}"
                )
            reader = reader.option("maxFilesPerTrigger", max_messages // max_rows)
        return self._with_envelope(reader.parquet(self._log.data_path))

    def append(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        token: str | None = None,
        value: Column | None = None,
    ) -> None:
        """Append messages after the existing offsets. Keyless messages are partitioned round-robin.

        A shuffle is needed only for keyed or ordered messages. `token` is an idempotency key:
        appending with the same token again is a no-op.
        """
        if self._log.has(token):
            return
        value = col("msg_value") if value is None else value
        partition = lit(None)
        if "msg_key" in df.columns:
            # With no explicit order, hashing the value spreads a large partition across tasks.
            partition = partition_for_key("msg_key", self.partitions)
            order = ["_partition", *(order or [xxhash64(value)])]
        position_cols = {
            "_partition": partition.cast("bigint"),
            "_offset": lit(None).cast("bigint"),
        }
        self._publish(df.withColumns(position_cols), order, value, token)

    def restore(self, df: DataFrame) -> None:
        positioned_df = df.selectExpr(
            "*", "msg_partition AS _partition", "msg_offset AS _offset"
        )
        self._publish(positioned_df, ["_partition", "_offset"], col("msg_value"))

    def backlog(self, received_count: int, last_serial: int | None) -> int | None:
        return None if last_serial is None else self.published() - last_serial - 1

    def _totals(self) -> _TopicTotals:
        return _TopicTotals(**(self._log.last_note() or {}))

    def _with_envelope(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"topic": lit(self.name), "timestamp_type": lit(0)})

    def _publish(
        self, df: DataFrame, order: Sequence, value: Column, token: str | None = None
    ) -> None:
        """Write and commit messages, assigning `_partition` and `_offset` if they are null."""
        pinned_df = pin_partitioning(df.repartitionByRange(*order) if order else df)
        task_stats = _count_by_task_and_partition(pinned_df)
        totals = self._totals()
        task_sizes = Counter()
        if not task_stats:
            return
        for stats in task_stats:
            task_sizes[stats.task] += stats.size
        task_starts = dict(zip(task_sizes, accumulate(task_sizes.values(), initial=0)))
        start_indices = nested_literal(
            [task_starts.get(i) for i in range(max(task_sizes) + 1)], "array<bigint>"
        )

        # The lower 33 bits of monotonically_increasing_id() are the row index within the task.
        row_index = start_indices[
            spark_partition_id()
        ] + monotonically_increasing_id() % (1 << 33)
        indexed_df = (
            pinned_df.sortWithinPartitions(*order) if order else pinned_df
        ).withColumn("_n", row_index)
        if "msg_timestamp" not in indexed_df.columns:
            indexed_df = indexed_df.withColumn("msg_timestamp", current_timestamp())
        partition, offset, end_offsets = self._positions(task_stats, totals)
        output_df = indexed_df.select(
            *(
                name
                for name in ("msg_key", "msg_headers")
                if name in indexed_df.columns
            ),
            "msg_timestamp",
            value.alias("msg_value"),
            partition.cast("bigint").alias("msg_partition"),
            offset.cast("bigint").alias("msg_offset"),
            (totals.messages + col("_n")).alias("msg_serial"),
        )
        path = self._log.new_path()
        output_df.write.option("maxRecordsPerFile", self.segment_rows).parquet(path)

        task_id, file_index = (
            regexp_extract("name", _PART_FILE_PATTERN, i).cast("int") for i in (1, 2)
        )
        rank = (
            totals.messages
            + get(start_indices, task_id)
            + file_index.cast("bigint") * self.segment_rows
        )
        max_rows = max(
            totals.largest_segment, min(self.segment_rows, max(task_sizes.values()))
        )
        new_totals = _TopicTotals(
            totals.messages + task_sizes.total(), max_rows, totals.ends | end_offsets
        )
        self._log.commit(path, rank, asdict(new_totals), token)

    def _positions(
        self, task_stats: list[Row], totals: _TopicTotals
    ) -> tuple[Column, Column, dict]:
        """Return partition and offset expressions for row index `_n`, and the new end offsets."""
        partition, row_index, counts = col("_partition"), col("_n"), Counter()
        for stats in task_stats:
            partition_id = str(stats.partition)
            min_offset = stats.first
            if min_offset is not None and min_offset < totals.ends.get(
                partition_id, min_offset
            ):
                raise ValueError(
                    f"offset {min_offset} lies before the end of partition {partition_id}"
                )
            counts[partition_id] += stats.size
        if task_stats[0].first is not None:
            return (
                partition,
                col("_offset"),
                {str(s.partition): s.last + 1 for s in task_stats},
            )

        if task_stats[0].partition is None:
            num_partitions, partition_starts = self.partitions, Counter()
            first_indices = {
                str((totals.messages + i) % num_partitions): i
                for i in range(num_partitions)
            }
            counts = {
                p: len(range(i, counts.total(), num_partitions))
                for p, i in first_indices.items()
            }
            partition = (totals.messages + row_index) % num_partitions
            row_index = expr(f"_n div {num_partitions}")
        else:
            partition_starts = dict(zip(counts, accumulate(counts.values(), initial=0)))
        offset_shifts = {p: totals.ends.get(p, 0) - partition_starts[p] for p in counts}
        offset = (
            row_index
            + nested_literal(offset_shifts, "map<string, bigint>")[
                partition.cast("string")
            ]
        )
        return (
            partition,
            offset,
            {p: totals.ends.get(p, 0) + n for p, n in counts.items()},
        )


def _count_by_task_and_partition(df: DataFrame) -> list[Row]:
    """Collect the row count and offset range for each task and topic partition.

    Each topic partition spans a contiguous range of tasks, so the result is small.
    """
    agg_exprs = "count(*) AS size", "min(_offset) AS first", "max(_offset) AS last"
    task_id = spark_partition_id().alias("task")
    partition = col("_partition").alias("partition")
    return sorted(df.groupBy(task_id, partition).agg(*map(expr, agg_exprs)).collect())
