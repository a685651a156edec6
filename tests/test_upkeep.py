"""Tests for redrive, compaction and republishing. The malformed dead letters are synthetic."""

import json
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest

from tests.compare import assert_matches_sql, column, rows_of
from tests.samples import RECORD, at, messages, store, value
from txnflow import sql_specs
from txnflow.plans.compaction import compact
from txnflow.plans.republish import repartition_by_account, rekey_topic_by_account
from txnflow.sources.folder_topic import FolderTopic
from txnflow.sources.http import echo_transport


def body(*records):
    return json.dumps(
        [
            RECORD | {"transactionid": txn_id, "location": location}
            for txn_id, location in records
        ]
    )


def test_compaction_keeps_entire_latest_version_and_rows_without_id(spark, tmp_path):
    df = store(
        spark, {}, {"location": None}, {"transactionid": ""}, {"transactionid": None}
    )
    [latest] = compact(df, str(tmp_path)).collect()
    assert (latest.location, latest.copies) == (None, 2)
    assert column(spark.read.parquet(str(tmp_path / "without_id")), "arrival_id") == [
        2,
        3,
    ]


def test_rekeying_preserves_payload_and_quarantines_messages_without_account(
    spark, tmp_path
):
    payloads = [
        b' {"accountid": "\xc3\xa9", "x": "\xff"} ',
        value(accountid=""),
        b"junk",
    ]
    topic = FolderTopic(spark, str(tmp_path / "keyed"), partitions=3)
    repartition_by_account(messages(spark, payloads), topic, str(tmp_path / "unkeyed"))
    assert topic.read().select("msg_key", "msg_value").collect() == [
        ("é".encode(), payloads[0])
    ]
    assert column(spark.read.parquet(str(tmp_path / "unkeyed")), "msg_offset") == [1, 2]


def test_rekeyed_topic_keeps_each_account_ordered_in_one_partition(
    spark, rough_dir, as_if_large
):
    rekeyed_df = rekey_topic_by_account(spark, rough_dir, partitions=5)
    expected_sql = f"""
        SELECT msg_partition, msg_offset, accountid, row_number() OVER (
            PARTITION BY accountid ORDER BY msg_timestamp, msg_partition, msg_offset) AS account_seq
        FROM ({sql_specs.load("decoded_records")}) WHERE accountid <> ''"""
    assert_matches_sql(
        rekeyed_df.drop("new_partition", "new_offset"), rough_dir, expected_sql
    )

    rows = rows_of(rekeyed_df.orderBy("new_partition", "new_offset"))
    partitions = [
        list(group) for _, group in groupby(rows, itemgetter("new_partition"))
    ]
    assert len(partitions) == 5
    for partition in partitions:
        assert [row["new_offset"] for row in partition] == list(range(len(partition)))
        last_seq_by_account = {}
        for row in partition:
            assert (
                row["account_seq"] == last_seq_by_account.get(row["accountid"], 0) + 1
            )
            last_seq_by_account[row["accountid"]] = row["account_seq"]
