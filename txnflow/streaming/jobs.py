"""Streaming query lifecycle (start, drain, restart) and shared sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnflow.operators.versions import latest_per_key
from txnflow.session import defaults_for_now
from txnflow.sources.batch_tables import MergedTable
from txnflow.sources.files import Folder

_STREAMING = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class StreamJob:
    """A streaming query with its checkpoint and output in `folder`. `read` returns the output.

    Each start resumes after the last micro-batch committed to the checkpoint.
    `read_defaults` are file source configs that apply unless already set on the session.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    read_defaults: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as '5 seconds', or with `availableNow` if omitted."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # A query copies the session config when it starts.
        with defaults_for_now(self.spark, _query_defaults(self.spark, self.folder)):
            return writer.trigger(**trigger).start()

    def run(self, interval: str | None = None) -> None:
        """Start the query and await termination, propagating errors. An interrupt stops it."""
        # Targeting one task per core yields one or two extra tasks, which delay every batch.
        split_conf = {
            "spark.sql.files.minPartitionNum": 4
            * self.spark.sparkContext.defaultParallelism
        }
        defaults = {
            **_log_defaults(self.spark, self.folder),
            **(self.read_defaults or split_conf),
        }
        # File sources and their logs read the original session's config after the query starts.
        with defaults_for_now(self.spark, defaults):
            query = self.start(interval)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the output so far."""
        self.run()
        return self.read()


def to_batches(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch and its ID to `write_batch`, which must tolerate replayed batches."""
    writer = stream.writeStream.foreachBatch(write_batch)
    return StreamJob(stream.sparkSession, writer, folder, read_output)


def append_to_table(stream: DataFrame, folder: str) -> StreamJob:
    """Append each row exactly once to the Parquet table `<folder>/table`."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(stream.schema).parquet(path)
    )


def upsert_to_table(
    aggregate: DataFrame, folder: str, keys: Sequence[str]
) -> StreamJob:
    """Upsert a streaming aggregate into `<folder>/table`, writing only changed groups."""
    spark = aggregate.sparkSession
    table = MergedTable(
        spark,
        f"{folder}/table",
        keys,
        lambda df: latest_per_key(df, keys, ["batch_id"]),
    )
    table.declare(aggregate.schema)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.append(updates, batch_id):
            # Spark only commits a batch's state if the batch is evaluated, even on replay.
            updates.write.format("noop").mode("append").save()

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(
        spark, writer, folder, lambda: table.current().select(*aggregate.columns)
    )


def _query_defaults(spark: SparkSession, folder: str) -> dict[str, str]:
    defaults = {
        # Use RocksDB because state that is never evicted can outgrow the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults | _log_defaults(spark, folder)


def _log_defaults(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return default configs for the checkpoint logs, which grow with every micro-batch."""
    # Each batch lists the file source log, where obsolete entries would accumulate for ten
    # minutes. Only this query reads the log, and Spark still retains what a restart needs.
    defaults = {"spark.sql.streaming.fileSource.log.cleanupDelay": "0"}
    if Folder(spark, folder).scheme == "file":
        # On locally mounted file systems the default manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return defaults
