"""Tests for micro-batch sink tables."""

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.compare import column
from tests.samples import make_df
from tests.work import work_done
from txnflow.operators.joins import BROADCAST_BYTES_SETTING
from txnflow.operators.versions import latest_per_key
from txnflow.sources.batch_tables import BatchTable, BucketedTable, MergedTable


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.append(spark.range(20).where("assert_true(id < 19) IS NULL"), 0)
    assert table.read().count() == 0
    assert table.append(spark.range(2), 0)
    assert not table.append(spark.range(5), 0)
    assert column(table.read(), "id") == [0, 1]


def test_replayed_batch_reads_previous_state(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (2, 10):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert [column(table.last_before(n), "id") for n in (2, 10, 11)] == [[], [2], [10]]


@pytest.fixture
def merged(spark, tmp_path):
    def merge(rows):
        return latest_per_key(rows, ["key"], ["batch_id"])

    return MergedTable(spark, str(tmp_path), ["key"], merge, check_every=2)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upserts_are_consistent_before_and_after_a_snapshot(
    spark, merged, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    expected = {}
    for batch_id, updates in enumerate(
        [{1: "a", None: "b"}, {None: None}, {3: "c"}, {1: "d"}, {}]
    ):
        merged.append(make_df(spark, "key int, text string", updates.items()), batch_id)
        expected |= updates
        assert Counter(merged.current().collect()) == Counter(expected.items())
    merged.append(make_df(spark, "key int, text string", [(1, "a")]), 0)
    assert dict(merged.current().collect()) == expected


def test_small_batches_do_not_rewrite_a_large_table(spark, merged, tmp_path):
    for batch_id, size in enumerate([5000, 1, 1, 1, 5000, 1]):
        batch_df = spark.range(size).selectExpr("id AS key", "md5(string(id)) AS text")
        merged.append(batch_df, batch_id)
    assert sorted(path.name for path in tmp_path.glob("_snapshots/*")) == [
        "through-1",
        "through-5",
    ]


def newest(rows):
    return latest_per_key(rows, ["key"], ["batch_id"])


def test_bucketed_table_keeps_one_row_per_key_when_bucket_count_changes(
    spark, tmp_path, setting
):
    path = os.path.relpath(tmp_path / "the branch's 100% table")
    table = BucketedTable(spark, path, ["key"], newest)
    expected = {}
    batches = [
        (3, dict.fromkeys([None, *range(20)], "a")),
        (3, {None: None, 1: "b", 20: "b"}),
        (5, dict.fromkeys(range(10, 30), "c")),
        (5, {}),
        (2, dict.fromkeys([None, *range(25, 40)], "d")),
    ]
    for batch_id, (num_buckets, updates) in enumerate(batches):
        setting("spark.sql.shuffle.partitions", num_buckets)
        batch_df = make_df(spark, "key int, text string", updates.items())
        assert table.append(batch_df, batch_id) and not table.append(batch_df, batch_id)
        if batch_id:
            table.compact()
        expected |= updates
        assert Counter(table.current().collect()) == Counter(expected.items())
    assert spark.catalog.listTables() == []


def test_first_append_to_bucketed_table_is_atomic(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["key"], newest)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(20).where("assert_true(id < 19) IS NULL").toDF("key"), 0
        )
    assert table.batch_ids() == []
    assert table.append(spark.range(2).toDF("key"), 0)
    assert column(table.current(), "key") == [0, 1]
