"""Parquet tables with idempotent micro-batch writes, so replaying a batch is a no-op."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from txnflow.operators.joins import prepare_lookup_with_stats
from txnflow.session import configure, defaults_for_now
from txnflow.sources.files import Folder

# Limits a merged table's write amplification to a small factor, regardless of table size.
SNAPSHOT_GROWTH_RATIO = 0.25

_SCHEMA_FILE = "_schema.json"
_BUCKETS_FILE = "_buckets"
# With one bucket per task and a spare concurrent writer, Spark skips sorting rows by bucket.
_BUCKET_WRITE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": 2,
}


class BatchTable:
    """An append-only table with one `batch_id=<n>` partition per micro-batch.

    Batch IDs come from the streaming checkpoint, so a table must be used with a single checkpoint.
    `options` and `partition_by` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self._options = options or {}
        self._partition_by = partition_by

    def declare(self, schema: StructType | str) -> None:
        """Persist the schema so the table can be read before its first batch is written."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder.write_text_once(_SCHEMA_FILE, schema.json())

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch atomically. Return False if it was already written."""
        self.declare(df.schema)
        writer = df.write.options(**self._options).partitionBy(*self._partition_by)
        return self.folder.write_parquet_once(_batch_path(batch_id), writer)

    def batch_ids(self) -> list[int]:
        return self._numbers("", "batch_id=")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        subdirs = [""] if batch_ids is None else map(_batch_path, batch_ids)
        reader = self.spark.read.schema(self._schema()).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self.folder / subdir for subdir in subdirs))

    def last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(self.batch_ids()[-1:]).drop("batch_id")

    def last_before(self, batch_id: int) -> DataFrame:
        """Read the latest batch before `batch_id`, for jobs that carry state across batches."""
        earlier_ids = (
            n for n in reversed(range(batch_id)) if self.folder.exists(_batch_path(n))
        )
        return self.read(list(islice(earlier_ids, 1))).drop("batch_id")

    def _schema(self) -> StructType:
        schema = StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))
        return schema.add("batch_id", "long")

    def _numbers(self, subdir: str, prefix: str) -> list[int]:
        names = self.folder.names(subdir)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )


class MergedTable(BatchTable):
    """A merge-on-read table that upserts micro-batches, keeping one row per value of `keys`.

    `merge` must reduce rows to one per key, preserve all columns, and give the same result when
    applied incrementally. Rewriting the table for every small batch would be too expensive, so
    batches are stored as deltas and merged on read. Every `check_every` batches, the deltas are
    compacted into a new snapshot if they have reached `SNAPSHOT_GROWTH_RATIO` times the size of
    the previous one.

    Set `newest_wins` only if `merge` always picks the row from the latest batch. Readers then skip
    fetching superseded rows, which saves a table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        check_every: int = 32,
        newest_wins: bool = False,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._merge = merge
        self._check_every = check_every
        self._newest_wins = newest_wins

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch, which must contain one row per key."""
        written = super().append(df, batch_id)
        if batch_id > 0 and (batch_id + 1) % self._check_every == 0:
            snapshot_id, delta_ids = self._parts()
            delta_bytes = sum(self.folder.size_bytes(_batch_path(n)) for n in delta_ids)
            base_bytes = (
                0
                if snapshot_id is None
                else self.folder.size_bytes(_snapshot_path(snapshot_id))
            )
            if delta_bytes >= SNAPSHOT_GROWTH_RATIO * base_bytes:
                self.compact()
        return written

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally semi-joined to the lookup `among`."""
        return self._merged(*self._parts(), among).drop("batch_id")

    def compact(self) -> None:
        """Write a snapshot that supersedes older snapshots and the batches it covers."""
        snapshot_id, delta_ids = self._parts()
        if delta_ids:
            merged_df = self._merged(snapshot_id, delta_ids)
            self.folder.write_parquet_once(
                _snapshot_path(delta_ids[-1]), merged_df.write
            )

    def _parts(self) -> tuple[int | None, list[int]]:
        """Return the last batch ID covered by the latest snapshot, and all later batch IDs."""
        snapshot_id = max(self._numbers("_snapshots", "through-"), default=None)
        return snapshot_id, [
            n for n in self.batch_ids() if snapshot_id is None or n > snapshot_id
        ]

    def _merged(
        self,
        snapshot_id: int | None,
        delta_ids: list[int],
        among: DataFrame | None = None,
    ) -> DataFrame:
        if snapshot_id is None:
            base_df = self.read(delta_ids[:1])
            delta_ids = delta_ids[1:]
        else:
            base_df = self.spark.read.schema(self._schema()).parquet(
                self.folder / _snapshot_path(snapshot_id)
            )
        if not delta_ids:
            return (
                base_df
                if among is None
                else base_df.join(among, list(self._keys), "semi")
            )

        delta_df = self.read(delta_ids)
        key = struct(*self._keys)
        if among is not None:
            return self._merge(
                base_df.unionByName(delta_df).join(among, list(self._keys), "semi")
            )
        changed_keys = prepare_lookup_with_stats(delta_df.select(key.alias("_changed")))
        if not changed_keys.is_broadcast:
            return self._merge(base_df.unionByName(delta_df))
        # The changed keys are small enough to broadcast, so unchanged rows avoid a shuffle.
        unchanged_df = base_df.join(changed_keys.table, key == col("_changed"), "anti")
        if self._newest_wins:
            return unchanged_df.unionByName(
                self._merge(delta_df) if len(delta_ids) > 1 else delta_df
            )
        matched_df = base_df.join(changed_keys.table, key == col("_changed"), "semi")
        return unchanged_df.unionByName(self._merge(matched_df.unionByName(delta_df)))


class BucketedTable(MergedTable):
    """A `MergedTable` bucketed by key, for tables that are large from the first batch.

    Large deltas are compacted by repartitioning them to match the buckets, which reads every row
    once and shuffles only the deltas. There is one bucket per shuffle partition; if that setting
    changes, the next such compaction rebuckets the whole table. Small deltas don't justify sorting
    the table, so they use regular `MergedTable` compaction, which writes an unbucketed snapshot.
    """

    def append(self, df: DataFrame, batch_id: int) -> bool:
        if self.folder.exists("_snapshots") or self.batch_ids():
            return super().append(df, batch_id)
        self.declare(df.schema)
        return self._write_buckets(_batch_path(batch_id), df)

    def compact(self) -> None:
        snapshot_id, pending_ids = self._parts()
        if not pending_ids:
            return
        base_dir = (
            _batch_path(pending_ids[0])
            if snapshot_id is None
            else _snapshot_path(snapshot_id)
        )
        delta_ids = pending_ids[1:] if snapshot_id is None else pending_ids
        delta_bytes = sum(self.folder.size_bytes(_batch_path(n)) for n in delta_ids)
        if (
            not delta_ids
            or delta_bytes < SNAPSHOT_GROWTH_RATIO * self.folder.size_bytes(base_dir)
        ):
            super().compact()
            return

        base_df = self._read_buckets(base_dir)
        if snapshot_id is None:
            base_df = base_df.withColumn("batch_id", lit(pending_ids[0]).cast("long"))
        # Spark preserves bucketing through a union only if the catalog table isn't the first input.
        combined_df = self._dealt(self.read(delta_ids)).unionByName(
            self._dealt(base_df)
        )
        self._write_buckets(_snapshot_path(pending_ids[-1]), self._merge(combined_df))

    def _bucket_count(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if `df` already matches."""
        return df.repartition(self._bucket_count(), *self._keys)

    def _write_buckets(self, subdir: str, df: DataFrame) -> bool:
        spark = df.sparkSession
        table = f"bucketed_{uuid.uuid4().hex}"
        num_buckets = self._bucket_count()

        def write(temp_path: str) -> None:
            writer = self._dealt(df).write.bucketBy(num_buckets, *self._keys)
            with defaults_for_now(spark, _BUCKET_WRITE_DEFAULTS):
                writer.saveAsTable(
                    table, "parquet", path=self.folder.location(temp_path)
                )
            spark.sql(f"DROP TABLE {table}")
            self.folder.write_text_once(
                f"{temp_path}/{_BUCKETS_FILE}", str(num_buckets)
            )

        return self.folder.write_folder_once(subdir, write)

    def _read_buckets(self, subdir: str) -> DataFrame:
        """Read a batch or snapshot, preserving its bucketing if it has any."""
        if not self.folder.exists(f"{subdir}/{_BUCKETS_FILE}"):
            return self.spark.read.schema(self._schema()).parquet(self.folder / subdir)
        table = f"bucketed_{uuid.uuid4().hex}"
        num_buckets = int(self.folder.read_text(f"{subdir}/{_BUCKETS_FILE}"))
        self.spark.sql(
            f"CREATE TABLE {table} ({self._schema().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(self._keys)}) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": self.folder.location(subdir)},
        )
        df = self.spark.table(table)
        # Bucketing requires a catalog table. Dropping it is safe: the plan already has the bucket
        # spec, and the files are not deleted.
        self.spark.sql(f"DROP TABLE {table}")
        return df


def _batch_path(batch_id: int) -> str:
    return f"batch_id={batch_id}"


def _snapshot_path(last_batch_id: int) -> str:
    return f"_snapshots/through-{last_batch_id}"
