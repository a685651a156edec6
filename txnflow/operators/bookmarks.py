"""Per-file bookmarks for incremental ingestion, so each run resumes where the last one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.joins import prepare_lookup
from txnflow.sources.batch_tables import BatchTable


class Bookmarks:
    """Tracks the high-water mark of `order` for each `file` in a table at `path`.

    Files may grow between runs, but rows that were already ingested must keep their positions.
    """

    def __init__(self, spark: SparkSession, path: str, file: str, order: str):
        self._file, self._order = file, order
        self._table = BatchTable(spark, path)
        self._table.declare(f"{file} string, reached bigint")

    def remaining(self, df: DataFrame) -> DataFrame:
        """Return the rows after their file's bookmark, and all rows of new files."""
        joined_df = df.join(prepare_lookup(self._table.last()), self._file, "left")
        return joined_df.where(f"reached IS NULL OR {self._order} > reached").drop(
            "reached"
        )

    def advance(self, processed_df: DataFrame) -> None:
        """Advance past these rows. Call after publishing to guarantee at-least-once delivery."""
        positions = processed_df.select(self._file, self._order)
        by_file = self._table.last().union(positions).groupBy(self._file)
        batch_id = max(self._table.batch_ids(), default=0) + 1
        self._table.append(by_file.agg(F.max("reached").alias("reached")), batch_id)
