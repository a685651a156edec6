"""Spark session configuration and helpers for persisting intermediate results to shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

import txnflow

# Required for correct results. All other settings are up to the caller.
REQUIRED_SETTINGS = {
    # Use UTC for day and week boundaries and for dates without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "txnflow", **settings: str) -> SparkSession:
    """Get or create a configured session. Master and resources come from `spark-submit`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(map=defaults | settings)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus tuning defaults where unset. Called by every source."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    tuning_defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Apply top-N-per-group limits before the shuffle, even for large N.
        "spark.sql.optimizer.windowGroupLimitThreshold": 1_000_000,
        # By default, file listing launches one task per file, up to 10,000 tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            max(16, spark.sparkContext.defaultParallelism)
        ),
        # Rows that share a key compress well, so partition size understates the skew.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    }
    apply_default_settings(spark, tuning_defaults)
    # Serialize the code with the HTTP tasks so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(txnflow)
    return spark


@contextmanager
def defaults_for_now(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for settings the user hasn't set, and unset them on exit."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="txnflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    # Spark itself reads the setting only at startup.
    if active_dir is None or urlsplit(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new `path` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Return `df` with partitioning that is stable across actions, without persisting it.

    Otherwise each action is replanned and may use different file splits or shuffle boundaries.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, row_count=count("*"))
    return materialized_df, metrics["row_count"]


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> list[str]:
    """Apply defaults for settings the user hasn't set, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
