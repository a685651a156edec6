"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests import datasets
from txnflow.operators.joins import BROADCAST_BYTES_SETTING
from txnflow.operators.ordering import SLICE_ROWS_SETTING
from txnflow.session import build_session

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "txnflow-tests",
        **{
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_messy_dataset(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_empty_dataset(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting: Callable[[str, object], None]) -> None:
    """Force the large-data code paths (key slicing and shuffle joins) on small inputs."""
    setting(SLICE_ROWS_SETTING, 32)
    setting(BROADCAST_BYTES_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
