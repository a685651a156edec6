"""Tests for the CLI commands, invoked as a user would run them."""

import shlex

import pytest

from tests.compare import column
from tests.samples import make_df, profile_body, write_export
from txnflow.cli import build_parser
from txnflow.cli.options import build_topic
from txnflow.sources.tables import read_table
from txnflow.sources.topics import KafkaTopic

RECEIVER_ARGS = "--endpoint http://receiver.invalid/ --dry-run"


@pytest.fixture
def exports(spark, tmp_path):
    """Set up an export with two valid rows and one invalid row, and return its ingest options."""
    write_export(
        tmp_path / "in/a.csv", {}, {"transactionid": "T2"}, {"customerage": "?"}
    )
    make_df(spark, "body string", [[profile_body()]]).write.parquet(
        str(tmp_path / "pool")
    )
    return "--input {work}/in --topic {work}/topic --profile-pool {work}/pool"


def test_parses_kafka_url_into_bootstrap_servers_and_topic(spark):
    command = "backfill --store s --topic kafka://a.invalid:1,b.invalid:2/pay --kafka-option k=v=w"
    args = build_parser().parse_args(command.split())
    expected = KafkaTopic(spark, "a.invalid:1,b.invalid:2", "pay", options={"k": "v=w"})
    assert build_topic(spark, args, args.topic) == expected
