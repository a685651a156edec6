"""Corpus table readers and helpers for passing columns through an operator unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from txnflow.session import configure, apply_default_settings
from txnflow.sources.files import Folder

# Use smaller batches because Spark sizes them by row count and each row is a whole document.
TEXT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}

# A Parquet file up to this size is often a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Configure the session with smaller batch sizes, unless the caller has already set them."""
    apply_default_settings(configure(spark), TEXT_BATCH_SETTINGS)
    return spark


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, which has at least `doc_id` and `text` columns.

    A corpus stored in a few small files is repartitioned across the cores, since text processing
    costs far more than the shuffle. Larger corpora keep their input partitioning.
    """
    docs = configure_for_text(spark).read.parquet(f"{data_dir}/documents.parquet")
    num_files, total_bytes = Folder(spark, data_dir).usage("documents.parquet")
    num_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        docs.repartition(num_tasks)
        if num_files < num_tasks and total_bytes < num_files * _ROW_GROUP_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which assigns a `quality` of 0 or 1 to a subset of documents."""
    return configure(spark).read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def carried(docs: DataFrame, columns: Sequence[str], *derived: Column) -> DataFrame:
    """Select passthrough `columns`, aliased by position to avoid name collisions, and `derived`."""
    return docs.select(
        *(_quoted_column(name).alias(_slot(i)) for i, name in enumerate(columns)),
        *derived,
    )


def restore_columns(
    df: DataFrame, columns: Sequence[str], *result_columns: str
) -> DataFrame:
    """Select passthrough `columns` under their original names, followed by `result_columns`."""
    return df.select(
        *(col(_slot(i)).alias(name) for i, name in enumerate(columns)), *result_columns
    )


def _slot(index: int) -> str:
    return f"carried_{index}"


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
