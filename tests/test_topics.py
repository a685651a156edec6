"""Tests for folder-backed topics and the options and data passed to the Kafka connector."""

import json
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tests.compare import column, rows_of
from tests.samples import NOON, expire_messages, messages, publish, store
from txnflow.plans.republish import backfill
from txnflow.sources.files import Folder
from txnflow.sources.folder_topic import FolderTopic
from txnflow.sources.topics import KafkaTopic
from txnflow.streaming.jobs import append_to_table


def make_messages_df(spark, count):
    return spark.range(count, numPartitions=4).selectExpr(
        "id", "binary(string(id)) AS msg_value"
    )


def read_by_partition(topic):
    partitions = defaultdict(list)
    for message in rows_of(topic.read().orderBy("msg_offset")):
        partitions[message["msg_partition"]].append(message)
    return list(partitions.values())


def test_appends_assign_contiguous_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), partitions=3, segment_rows=7)
    for _ in range(2):
        topic.append(make_messages_df(spark, 50))
    partitions = read_by_partition(topic)
    assert len(partitions) == 3
    assert all(
        [m["msg_offset"] for m in rows] == list(range(len(rows))) for rows in partitions
    )
    assert sorted(map(int, column(topic.read(), "msg_value"))) == sorted(
        2 * list(range(50))
    )
    assert topic.read().select("topic", "msg_key").distinct().collect() == [
        ("bank_transactions", None)
    ]


def test_messages_with_same_key_share_partition_and_keep_order(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), partitions=3, segment_rows=9)
    keyed_df = make_messages_df(spark, 200).withColumn(
        "msg_key", expr("binary(string(id % 11))")
    )
    topic.append(keyed_df.repartition(5), order=["id"])
    partitions = read_by_partition(topic)
    assert (
        sum(len({message["msg_key"] for message in rows}) for rows in partitions) == 11
    )
    for rows in partitions:
        ids = [int(message["msg_value"]) for message in rows]
        assert ids == sorted(ids)


@pytest.mark.parametrize("failing", ["commits/", "tokens/", "_spark_metadata/"])
def test_retry_with_same_token_completes_interrupted_append_idempotently(
    spark, tmp_path, monkeypatch, failing
):
    topic = FolderTopic(spark, str(tmp_path), segment_rows=5)
    original_rename = Folder.rename

    def rename_or_fail(folder, source, target):
        if failing in target:
            raise OSError("cut short")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(Folder, "rename", rename_or_fail)
        topic.append(make_messages_df(spark, 40), ["id"], token="same")
    assert topic.read().count() == 0
    for _ in range(2):
        topic.append(make_messages_df(spark, 40), ["id"], token="same")
    assert list(map(int, column(topic.read(), "msg_value", "msg_offset"))) == list(
        range(40)
    )


def test_append_uses_constant_number_of_file_operations(spark, tmp_path, monkeypatch):
    calls, original_at = [], Folder._at
    monkeypatch.setattr(
        Folder, "_at", lambda *args: calls.append(args) or original_at(*args)
    )
    operation_counts = []
    for num_segments in (10, 2000):
        topic = FolderTopic(spark, str(tmp_path / str(num_segments)), segment_rows=1)
        calls.clear()
        topic.append(make_messages_df(spark, num_segments).repartition(8))
        assert topic.backlog(1, 0) == num_segments - 1
        operation_counts.append(len(calls))
        assert (
            len(list(tmp_path.glob(f"{num_segments}/segments/*/*.parquet")))
            == num_segments
        )
    assert operation_counts[0] == operation_counts[1] < 40


def test_stream_reads_many_appends_after_earliest_expire(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = append_to_table(topic.read_stream(), str(tmp_path / "job"))
    for offset in range(21):
        publish(FolderTopic(spark, topic.path), b"%d" % offset)
        if offset == 4:
            job.run()
            expire_messages(topic, 3)
    assert column(topic.read(), "msg_offset") == list(range(3, 21))
    assert column(job.drain(), "msg_offset") == list(range(21))


def test_failed_append_raises_and_publishes_nothing(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        topic.append(make_messages_df(spark, 20).where("assert_true(id < 19) IS NULL"))
    assert topic.read().count() == 0


def test_offsets_are_not_reused_after_messages_expire(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    publish(topic, b"a", b"b")
    expire_messages(topic, 1)
    publish(topic, b"c")
    assert column(topic.read(), "msg_offset") == [2]


def test_restore_preserves_positions_and_rejects_earlier_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), segment_rows=2)
    retained_df = messages(spark, [b"a", None, b""], 5).union(
        messages(spark, [b"d"], 2**40, 3)
    )
    topic.restore(retained_df)
    columns = ["msg_partition", "msg_offset", "msg_timestamp", "msg_value"]
    assert (
        sorted(topic.read().select(columns).collect())
        == retained_df.select(columns).collect()
    )
    with pytest.raises(ValueError, match="before the end"):
        topic.restore(messages(spark, [b"again"], 7))


def test_rejects_rate_limit_below_segment_size(spark, tmp_path):
    with pytest.raises(ValueError, match="exceed the cap"):
        FolderTopic(spark, str(tmp_path), segment_rows=10).read_stream(5)


def test_kafka_options_start_at_earliest_limit_rate_and_tolerate_data_loss(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", options={"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "bank_transactions",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    write_options = {"topic": "bank_transactions", "kafka.max.block.ms": "5000"}
    assert topic.read_options(1000).items() >= (common_options | read_options).items()
    assert "maxOffsetsPerTrigger" not in topic.read_options()
    assert topic.write_options() == common_options | write_options


def test_messages_round_trip_through_kafka_schema(spark):
    original_df = messages(spark, [b"a", b"b"], partition=2).withColumn(
        "msg_headers", expr("map('origin', 'test')")
    )
    kafka_df = KafkaTopic.to_kafka(original_df, col("msg_partition"), ["msg_offset"])
    broker_metadata = {
        "topic": "test",
        "offset": 0,
        "timestamp": NOON,
        "timestampType": 0,
    }
    result_df = KafkaTopic.from_kafka(
        kafka_df.withColumns({k: lit(v) for k, v in broker_metadata.items()})
    )
    columns = ["msg_key", "msg_value", "msg_partition", "msg_headers"]
    assert result_df.select(columns).collect() == original_df.select(columns).collect()


@pytest.mark.parametrize(
    "keyed, order, columns",
    [
        (False, [], ["value"]),
        (False, ["id"], ["value", "partition"]),
        (True, ["id"], ["key", "value"]),
    ],
)
def test_kafka_assigns_partition_unless_unkeyed_messages_require_ordering(
    spark, monkeypatch, keyed, order, columns
):
    df = make_messages_df(spark, 60).repartition(3)
    written_dfs = []
    if keyed:
        df = df.withColumn("msg_key", expr("binary(string(id % 7))"))
    monkeypatch.setattr(
        KafkaTopic, "_write", lambda topic, kafka_df: written_dfs.append(kafka_df)
    )
    KafkaTopic(spark, "broker.invalid:9092", partitions=3).append(df, order)
    assert written_dfs[0].columns == columns
    if order:
        groups = defaultdict(list)
        for row in written_dfs[0].withColumn("task", spark_partition_id()).collect():
            groups[row["key" if keyed else "partition"]].append(
                (row.task, int(row.value))
            )
        assert all(
            group == sorted(group) and group[0][0] == group[-1][0]
            for group in groups.values()
        )


def test_backfill_uses_all_kafka_partitions(spark, monkeypatch):
    df = store(spark, *({"transactionid": f"T{n}"} for n in range(200)))
    written_dfs = []
    monkeypatch.setattr(
        KafkaTopic, "_write", lambda topic, kafka_df: written_dfs.append(kafka_df)
    )
    backfill(df, KafkaTopic(spark, "broker.invalid:9092", partitions=8))
    assignments = set(
        written_dfs[0].select("partition", spark_partition_id().alias("task")).collect()
    )
    assert sorted(row.partition for row in assignments) == list(range(8))
    assert len({row.task for row in assignments}) > 1


def test_kafka_backlog_counts_from_current_batch_to_latest_offsets(spark, tmp_path):
    folder_topic = FolderTopic(spark, str(tmp_path))
    publish(folder_topic, b"a")
    completed_query = append_to_table(
        folder_topic.read_stream(), str(tmp_path / "job")
    ).start()
    completed_query.awaitTermination()
    # Patch a real progress report with offsets in the Kafka source's format.
    progress = json.loads(completed_query.lastProgress.json)
    progress["sources"][0] |= {
        "description": "KafkaV2[Subscribe[pay]]",
        "latestOffset": {"pay": {"0": 100, "1": 50}},
        "endOffset": {"pay": {"0": 10, "1": 20}},
    }
    query = SimpleNamespace(lastProgress=StreamingQueryProgress.fromJson(progress))
    session = SimpleNamespace(streams=SimpleNamespace(active=[query]))
    assert (
        KafkaTopic(session, "broker.invalid:9092", "pay").backlog(30, None) == 60 + 30
    )
    assert KafkaTopic(session, "broker.invalid:9092", "other").backlog(0, None) is None
