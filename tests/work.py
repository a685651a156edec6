"""Helpers for collecting input and shuffle metrics from Spark stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics summed over all stages run in the block, populated on exit."""
    metrics = JobMetrics()
    baseline_stage_id = next(
        (stage.stageId() for stage in _iter_latest_stages(spark)), -1
    )
    yield metrics
    for stage in _iter_latest_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def _iter_latest_stages(spark: SparkSession) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).iterator()
    )
    while stages.hasNext():
        yield stages.next()
