"""A date-partitioned table that supports small-file compaction alongside ongoing appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txnflow.operators.ordering import count_before, with_window_measures
from txnflow.sources.batch_tables import BatchTable

TARGET_FILE_ROWS = 100_000


class DayTable(BatchTable):
    """A table whose batches and compacted files are partitioned by the date column `day`.

    A compaction is committed by an atomic rename to `_merged/through-<batch>`. It supersedes all
    batches up to and including that one, as well as the matching date partitions of earlier
    compactions. Readers ignore superseded data.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        super().__init__(spark, path, partition_by=[day])
        self._day = day

    def current(self) -> DataFrame:
        """Read all rows, skipping files superseded by compaction."""
        return self.with_files().drop("file", "file_row")

    def with_files(self) -> DataFrame:
        """Read the current rows with their source path (`file`) and row index (`file_row`)."""
        return self._rows(*self._parts())

    def merge_files(self, target_rows: int = TARGET_FILE_ROWS) -> None:
        """Compact each day with new batches into the fewest files of at most `target_rows` rows."""
        if target_rows < 1:
            raise ValueError("target_rows must be at least 1")
        compactions, pending_ids = self._parts()
        if not pending_ids:
            return
        days = {
            day
            for batch_id in pending_ids
            for day in self._days(f"batch_id={batch_id}")
        }
        df = self._rows(
            {day: n for day, n in compactions.items() if day in days}, pending_ids
        )
        file_index = expr(f"_earlier div {target_rows}")
        # A task may write several files for one day. Only the day's last file can be partial, so
        # the file count stays minimal.
        repartitioned_df = (
            with_window_measures(
                df, [self._day], ["file", "file_row"], _earlier=count_before()
            )
            .repartition(self._day, file_index)
            .drop("file", "file_row", "_earlier")
        )
        writer = repartitioned_df.write.option(
            "maxRecordsPerFile", target_rows
        ).partitionBy(self._day)
        self.folder.write_parquet_once(_merge(pending_ids[-1]), writer)

    def _parts(self) -> tuple[dict[str, int], list[int]]:
        """Return the latest compaction ID for each day, and the IDs of uncompacted batches."""
        compaction_ids = self._numbers("_merged", "through-")
        latest_by_day = {
            day: n for n in compaction_ids for day in self._days(_merge(n))
        }
        return latest_by_day, [
            n for n in self.batch_ids() if not compaction_ids or n > compaction_ids[-1]
        ]

    def _days(self, subdir: str) -> list[str]:
        return [
            name
            for name in self.folder.names(subdir)
            if name.startswith(f"{self._day}=")
        ]

    def _rows(self, compactions: dict[str, int], pending_ids: list[int]) -> DataFrame:
        dfs = [self.read(pending_ids)]
        for compaction_id in sorted(set(compactions.values())):
            base_path = self.folder / _merge(compaction_id)
            reader = self.spark.read.schema(self._schema()).option(
                "basePath", base_path
            )
            day_paths = (
                f"{base_path}/{day}"
                for day, n in compactions.items()
                if n == compaction_id
            )
            dfs.append(reader.parquet(*day_paths))
        metadata_exprs = (
            "_metadata.file_path AS file",
            "_metadata.row_index AS file_row",
        )
        dfs_with_metadata = (
            df.selectExpr("*", *metadata_exprs).drop("batch_id") for df in dfs
        )
        return reduce(DataFrame.unionByName, dfs_with_metadata)


def _merge(last_batch_id: int) -> str:
    return f"_merged/through-{last_batch_id}"
