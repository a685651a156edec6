"""Test that streaming job results are independent of batching and survive crashes."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.compare import assert_same_rows, column, rows_of, run_reference_query
from tests.samples import at, make_df, messages, make_messages, publish, store, value
from tests.work import work_done
from txnflow.operators.joins import Salting
from txnflow.plans.republish import rate_limited_backfill_job
from txnflow.record import EXPORT_FIELDS, names
from txnflow.sources.batch_tables import BatchTable
from txnflow.sources.files import Folder
from txnflow.sources.folder_topic import FolderTopic
from txnflow.sources.tables import read_table, stream_path
from txnflow.streaming import (
    aggregates,
    heavy_hitters,
    lateness,
    matching,
    sessions,
    storage,
)
from txnflow.streaming.replay import split_evenly
from txnflow.streaming.settlement import BOOKING_FIELDS, settlement_job


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), segment_rows=40)


@pytest.fixture
def with_a_crash(spark, rough_dir, tmp_path, topic, setting):
    """Run a job over the topic in two parts, deleting the first commit to force a replay."""
    setting("spark.sql.shuffle.partitions", 2)

    def run(build_job):
        first, second = split_evenly(read_table(spark, rough_dir, "topic_messages"), 2)
        topic.restore(first)
        build_job(topic.read_stream(), str(tmp_path)).run()
        Path(tmp_path, "checkpoint/commits/0").unlink()
        topic.restore(second)
        return build_job(topic.read_stream(), str(tmp_path)).drain()

    return run


@pytest.mark.parametrize(
    "build, statement",
    [
        (aggregates.hourly_totals_job, "stream_hourly_channel_totals"),
        (aggregates.velocity_alerts_job, "stream_velocity_alerts"),
        (aggregates.account_state_job, "stream_account_state"),
        (sessions.sessions_job, "stream_account_sessions"),
    ],
)
def test_aggregates_recover_from_crash(with_a_crash, rough_dir, build, statement):
    assert_same_rows(
        rows_of(with_a_crash(build)), run_reference_query(rough_dir, statement)
    )


def test_upsert_is_idempotent_on_replay(spark, with_a_crash, rough_dir):
    job = partial(storage.upsert_job, read_table(spark, rough_dir, "received_txns"))
    assert_same_rows(
        rows_of(with_a_crash(job)),
        run_reference_query(rough_dir, "upsert_topic_into_store"),
    )


def test_compaction_scans_table_once_without_shuffling_it(
    spark, topic, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 2)
    ids = [None, "", "T0", *(f"T{number}" for number in range(300))]
    stored_df = store(spark, *({"transactionid": txn_id} for txn_id in ids))
    job = storage.upsert_job(stored_df, topic.read_stream(), str(tmp_path))
    for size in (300, 450):
        publish(
            topic,
            None,
            value(transactionid=None),
            *make_messages(size - 50, size + 150),
        )
        publish(topic, value(transactionid=f"T{size}", location=None))
        job.run()
        publish(topic, *make_messages(size + 100, size + 150))
        job.run()
        with work_done(spark) as metrics:
            storage.transaction_table(spark, str(tmp_path)).compact()
        assert (metrics.rows_read, metrics.rows_shuffled) == (size + 250, 250)
    assert Counter(column(job.read(), "origin")) == {
        "kept": 250,
        "updated": 50,
        "inserted": 300,
    }
    assert column(job.read().where("location IS NULL"), "transactionid") == [
        "T300",
        "T450",
    ]


def test_archive_writes_each_message_once_partitioned_by_day(
    with_a_crash, rough_dir, tmp_path
):
    expected = run_reference_query(rough_dir, "decoded_records")
    for record in expected:
        del record["fault"]
        record["txn_day"] = (
            record["transactiondate"] and record["transactiondate"].date()
        )
    assert_same_rows(rows_of(with_a_crash(storage.archive_job)), expected)
    partition_dirs = {path.name for path in tmp_path.glob("table/batch_id=*/txn_day=*")}
    assert len(partition_dirs) == len({record["txn_day"] for record in expected})


def test_routes_each_dated_record_as_late_or_on_time(
    spark, with_a_crash, rough_dir, tmp_path
):
    expected = run_reference_query(rough_dir, "stream_late_messages")
    late_df = with_a_crash(lateness.late_routing_job)
    assert_same_rows(rows_of(late_df.select(*expected[0])), expected)
    dated = [
        row
        for row in run_reference_query(rough_dir, "decoded_records")
        if row["transactiondate"]
    ]
    assert BatchTable(spark, str(tmp_path / "timely")).read().count() == len(
        dated
    ) - len(expected)


def test_deduplication_drops_resends_and_keeps_corrections(
    spark, with_a_crash, rough_dir
):
    def project(rows, fields):
        return [tuple(row[name] for name in fields) for row in rows]

    sent = [
        row
        for row in run_reference_query(rough_dir, "decoded_records")
        if row["transactionid"]
    ]
    distinct_records = Counter(set(project(sent, names(EXPORT_FIELDS))))
    assert len(distinct_records) < len(sent)
    outputs = with_a_crash(storage.drop_resends_job), storage.stream_drop_resends(
        spark, rough_dir
    )
    for deduplicated in map(rows_of, outputs):
        assert Counter(project(deduplicated, names(EXPORT_FIELDS))) == distinct_records
        assert set(project(deduplicated, names())) <= set(project(sent, names()))


def assert_within_heavy_hitter_bounds(reported, data_dir, share):
    records, reported = (
        run_reference_query(data_dir, "decoded_records"),
        reported.collect(),
    )
    for field in heavy_hitters.TRACKED_FIELDS:
        exact_counts = Counter(record[field] for record in records if record[field])
        threshold = share * exact_counts.total()
        rows = {row.field_value: row for row in reported if row.field_name == field}
        assert {
            value for value, count in exact_counts.items() if count >= threshold
        } <= rows.keys()
        for field_value, row in rows.items():
            assert exact_counts[field_value] >= threshold / 2
            assert (
                0 <= exact_counts[field_value] - row.estimated_messages <= threshold / 4
            )
            assert row.field_messages == exact_counts.total()


def test_heavy_hitters_within_bounds_on_retained_topic(spark, medium_dir):
    result_df = heavy_hitters.approx_heavy_hitters(spark, medium_dir)
    assert_within_heavy_hitter_bounds(result_df, medium_dir, share=0.01)


def test_heavy_hitters_within_bounds_with_few_counters(with_a_crash, rough_dir):
    result_df = with_a_crash(partial(heavy_hitters.heavy_hitters_job, share=0.2))
    assert_within_heavy_hitter_bounds(result_df, rough_dir, share=0.2)


def test_late_record_merges_sessions_at_exact_thirty_minute_gap(topic, tmp_path):
    job = sessions.sessions_job(topic.read_stream(), str(tmp_path))
    event_times = [at(), at(minutes=60), at(minutes=90, microseconds=1)]
    publish(topic, *(value(transactiondate=event_time) for event_time in event_times))
    assert job.drain().count() == 3
    publish(topic, value(transactiondate=at(minutes=30), transactionid="T2"))
    merged_df = job.drain().orderBy("session_start").select("messages", "transactions")
    assert merged_df.collect() == [(3, 2), (1, 1)]


def test_reviews_match_regardless_of_arrival_order_or_salt_changes(
    spark, topic, tmp_path
):
    def append_reviews(*rows):
        make_df(spark, "fraud_reviews", rows).write.mode("append").parquet(
            str(tmp_path / "reviews")
        )

    early_review = (1, "T2", at(hours=168), True)
    append_reviews(
        early_review,
        (2, "T2", at(hours=168, microseconds=1), True),
        (3, "T2", at(hours=1), None),
    )
    topic.restore(messages(spark, [value(transactionid="T1")]))
    reviews_df = stream_path(spark, str(tmp_path / "reviews"), "fraud_reviews")
    build_job = partial(
        matching.match_reviews_job,
        reviews_df,
        topic.read_stream(),
        str(tmp_path / "job"),
    )
    assert (
        build_job(salts=(Salting(["T2"], 50), Salting(["T1", "T2"], 50)))
        .drain()
        .count()
        == 0
    )

    append_reviews(
        early_review, (4, "T1", at(), False), (5, "T1", at(microseconds=-1), False)
    )
    topic.restore(messages(spark, [value(transactionid="T2")], first_offset=1))
    matched_df = build_job().drain().select("review_id", "msg_offset", "wait_seconds")
    assert sorted(matched_df.collect()) == [(1, 1, 168 * 3600), (4, 0, 0)]


def test_batch_writes_only_affected_sessions(spark, topic, tmp_path):
    job = sessions.sessions_job(topic.read_stream(), str(tmp_path))
    publish(topic, *(value(transactiondate=at(days=day)) for day in range(20)))
    job.run()
    publish(topic, value(transactiondate=at(days=7, minutes=-10)))
    assert job.drain().count() == 20
    written_df = BatchTable(spark, str(tmp_path / "sessions")).read([1])
    assert column(written_df, "messages", "session_start") == [2, None]


def test_velocity_alerts_read_each_message_once(topic, tmp_path):
    publish(
        topic,
        *(value(transactionid=f"T{n % 4}", transactionamount=n) for n in range(6)),
    )
    job = aggregates.velocity_alerts_job(topic.read_stream(), str(tmp_path))
    query = job.start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 6
    assert job.read().select("transactions", "amount_max").collect() == [(4, 5.0)] * 2


def test_backfill_is_ordered_and_rate_limited(spark):
    shuffled_df = spark.range(5500).selectExpr(
        "id AS arrival_id", "id * 7919 % 5500 AS second"
    )
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in store(spark).dtypes[2:]
    )
    df = shuffled_df.selectExpr("arrival_id", "second", *null_columns)
    job = rate_limited_backfill_job(
        df.withColumn("transactiondate", timestamp_seconds("second")), 2
    )

    batches = []
    job.writer.foreachBatch(
        lambda batch_df, _: batches.append(rows_of(batch_df.orderBy("seq")))
    )
    job.run()
    assert len(batches) >= 3 and max(map(len, batches)) <= 2000
    actual = [
        (row["seq"], row["transactiondate"].timestamp())
        for batch in batches
        for row in batch
    ]
    assert actual == [(n, n) for n in range(5500)]


def test_settlement_recovers_from_crash(spark, with_a_crash, rough_dir):
    job = partial(settlement_job, read_table(spark, rough_dir, "received_txns"))
    assert_same_rows(
        rows_of(with_a_crash(job)),
        run_reference_query(rough_dir, "stream_merchant_settlement"),
    )


def test_correction_fully_retracts_previous_version_from_totals(spark, topic, tmp_path):
    stored_df = store(spark, {"transactionamount": 1e300}, {"transactionid": "T2"})
    job = settlement_job(stored_df, topic.read_stream(), str(tmp_path))

    def get_totals_after(**overrides):
        publish(topic, value(**overrides))
        return sorted(job.drain().drop("txn_day").collect())

    assert get_totals_after(merchantid="M2") == [
        ("M1", 1, 12.5, 0.0),
        ("M2", 1, 12.5, 0.0),
    ]
    assert get_totals_after(merchantid="") == [("M1", 1, 12.5, 0.0)]


def test_settlement_batch_scans_store_once_for_ids_and_once_for_days(
    spark, topic, tmp_path
):
    edge_cases = [
        {"transactionid": None},
        {"transactionid": ""},
        {"transactionid": "T0"},
    ]
    edge_cases += [
        {"transactionid": name, name: None}
        for name in ("merchantid", "transactiondate")
    ]
    valid_rows = [
        {"transactionid": f"T{n}", "merchantid": f"M{n}"} for n in range(1000)
    ]
    job = settlement_job(
        store(spark, *edge_cases, *valid_rows), topic.read_stream(), str(tmp_path)
    )
    publish(topic, value(transactionid="T2"), value(transactionid=None), None)
    job.run()
    publish(
        topic,
        value(transactionid="T3", transactionamount=None),
        value(transactionid="T2"),
    )
    with work_done(spark) as batch_metrics:
        job.run()
    with work_done(spark) as read_metrics:
        totals = job.read().drop("txn_day").collect()
    assert len(totals) == 998 and ("M1", 3, 25.0, 0.0) in totals
    assert (batch_metrics.rows_read // 1000, read_metrics.rows_read // 1000) == (2, 1)


@pytest.mark.parametrize("loser_is_stored", [False, True])
def test_stale_message_does_not_overwrite_snapshot_version(
    spark, topic, tmp_path, loser_is_stored
):
    def make_message_df(offset, timestamp, **overrides):
        return messages(spark, [value(**overrides)], offset).withColumn(
            "msg_timestamp", lit(timestamp)
        )

    table = storage.transaction_table(spark, str(tmp_path))
    if loser_is_stored:
        initial_df = storage.versions_from_store(store(spark, {}), BOOKING_FIELDS)
        table.append(initial_df, storage.INITIAL_BATCH_ID)
    job = settlement_job(store(spark, {}), topic.read_stream(), str(tmp_path))
    topic.restore(make_message_df(0, at(hours=1), transactionamount=20.0))
    job.run()
    table.compact()

    stale_df = make_message_df(1, at(), transactionamount=300.0, merchantid="M2")
    if loser_is_stored:
        table.append(storage.versions_from_messages(stale_df, BOOKING_FIELDS), 1)
    topic.restore(stale_df)
    job.run()
    topic.restore(make_message_df(2, at(), transactionid="T2", transactionamount=1.0))
    assert job.drain().drop("txn_day").collect() == [("M1", 2, 21.0, 0.0)]


def test_archive_compaction_can_be_interrupted_and_rerun(
    spark, topic, tmp_path, monkeypatch
):
    job = storage.archive_job(topic.read_stream(), str(tmp_path))
    archive = storage.archive_table(spark, str(tmp_path))

    def archive_batch(*dates):
        publish(topic, *(value(transactiondate=date) for date in dates))
        job.run()

    def count_rows_per_file():
        counts_df = archive.with_files().groupBy("txn_day", "file").count()
        return counts_df.orderBy("txn_day", "count").collect()

    archive_batch(at(), at(), at(days=1), None)
    archive_batch(at(), at(), at(), at(days=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        archive.merge_files(4)
    assert [file["count"] for file in count_rows_per_file()] == [1, 2, 3, 1, 1]

    archive.merge_files(4)
    compacted = count_rows_per_file()
    assert [file["count"] for file in compacted] == [1, 1, 4, 2]
    archive_batch(at(days=1))
    archive.merge_files(4)
    *unchanged, rewritten = count_rows_per_file()
    assert (unchanged, rewritten["count"]) == (compacted[:-1], 3)
    assert column(job.read(), "msg_offset") == list(range(9))
