"""Tests for query plan properties that matter at scale but are not visible in the results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import column
from txnflow.cli.catalog import REPORTS
from txnflow.operators.codec import decode
from txnflow.operators.copies import drop_copies
from txnflow.operators.graphs import LinkTable
from txnflow.operators.joins import (
    BROADCAST_BYTES_SETTING,
    Salting,
    StaticLookup,
    prepare_lookup,
    prepare_lookup_with_stats,
)
from txnflow.operators.ordering import (
    top_n_per_group,
    previous_row,
    with_window_measures,
)
from txnflow.session import configure, defaults_for_now, materialize, get_shared_folder
from txnflow.sources.csv_files import read_folder
from txnflow.sources.tables import read_table
from txnflow.streaming.jobs import append_to_table
from txnflow.streaming.storage import archive_job


@pytest.fixture
def plan_of(capsys):
    def get_plan(query):
        query.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 5000)) AS key"
    )


@pytest.fixture
def skewed_stream(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "in"))
    return spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "in"))


@pytest.fixture
def tiny_partitions(setting):
    """Lower the broadcast and AQE size thresholds so small data is planned like large data."""
    setting(BROADCAST_BYTES_SETTING, 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


def test_filter_on_decoded_fields_does_not_reparse_json(spark, small_dir, plan_of):
    decoded_df = decode(read_table(spark, small_dir, "topic_messages"))
    filtered_df = decoded_df.where("accountid <> '' AND transactiondate IS NOT NULL")
    # The second from_json is the fallback for messages that the first could not parse.
    assert (
        plan_of(filtered_df).count("from_json")
        == plan_of(decoded_df).count("from_json")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "type_export_rows",
        "parse_profile_responses",
        "export_dates_to_iso",
        "encode_records",
    ],
)
def test_row_level_stages_run_in_jvm_without_shuffle(spark, small_dir, plan_of, name):
    assert not re.search(
        "Exchange|Arrow|Python", plan_of(REPORTS[name](spark, small_dir))
    )


def test_reports_prune_unused_columns(spark, small_dir, plan_of):
    assert "msg_value" not in plan_of(REPORTS["topic_offset_gaps"](spark, small_dir))
    plan = plan_of(REPORTS["daily_volume_rollup"](spark, small_dir))
    assert "customeroccupation" not in plan
    assert "PushedFilters: [IsNotNull(transactionid)" in plan
    assert "partial_max_by" in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, plan_of):
    plan = plan_of(top_n_per_group(skewed, ["key"], ["id"], 5000, "place"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, plan_of, setting):
    setting(BROADCAST_BYTES_SETTING, 10_000)
    for width, strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup_df = spark.range(50).selectExpr(
            "string(id) AS key", f"repeat('x', {width}) AS text"
        )
        assert strategy in plan_of(skewed.join(prepare_lookup(lookup_df), "key"))


def test_join_with_large_lookup_splits_skewed_partition(
    skewed, plan_of, tiny_partitions
):
    joined_df = skewed.join(prepare_lookup(skewed.groupBy("key").count()), "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_stream_static_join_with_large_lookup_splits_skewed_partition(
    skewed, skewed_stream, tmp_path, tiny_partitions
):
    joined_df = skewed_stream.join(
        prepare_lookup(skewed.groupBy("key").count()), "key", "left"
    )
    hot_df = append_to_table(joined_df, str(tmp_path)).drain().where("key = 'hot'")
    assert hot_df.select("_metadata.file_name").distinct().count() > 1


def test_static_lookup_shuffles_only_micro_batch_and_distributes_hot_key(
    skewed, skewed_stream, tmp_path, as_if_large, plan_of
):
    lookup = StaticLookup(
        prepare_lookup_with_stats(skewed.groupBy("key").count()), ["key"], skewed
    )
    job = append_to_table(lookup.attach(skewed_stream), str(tmp_path))
    query = job.start()
    query.awaitTermination()
    final_plan = plan_of(query).partition("== Initial Plan ==")[0]
    plan_nodes = re.findall(r"Exchange|Sort |Bucketed: true", final_plan)
    assert plan_nodes == ["Sort ", "Exchange", "Bucketed: true"]
    hot_df = job.read().where("key = 'hot' AND count = 20000")
    assert (
        hot_df.count() == 20_000
        and hot_df.select("_metadata.file_name").distinct().count() > 1
    )


@pytest.mark.parametrize("end", ["node", "hub"])
def test_graph_traversal_step_does_not_shuffle_edges(skewed, as_if_large, plan_of, end):
    edges = LinkTable(skewed.selectExpr("string(id) AS node", "key AS hub"))
    joined_df = edges.at(end, materialize(edges.table.select(end).distinct()))
    assert plan_of(joined_df).count("Exchange") == 1
    assert joined_df.count() == 60_000


def test_slice_aggregates_are_not_broadcast_above_size_threshold(
    skewed, as_if_large, plan_of
):
    assert "Broadcast" not in plan_of(
        with_window_measures(skewed, ["key"], ["id"], last=previous_row("id"))
    )


def test_configure_preserves_user_aqe_settings(spark, setting):
    conf_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.forceOptimizeSkewedJoin",
    ]
    for key in conf_keys:
        setting(key, "false")
    assert [configure(spark).conf.get(key) for key in conf_keys] == ["false", "false"]


def test_archive_writes_skewed_date_partition_in_parallel(
    skewed_stream, tmp_path, tiny_partitions
):
    messages_df = skewed_stream.selectExpr(
        "0L AS msg_partition",
        "id AS msg_offset",
        "timestamp_seconds(id) AS msg_timestamp",
        "binary(to_json(map('transactiondate', if(key = 'hot', 0, 86400)))) AS msg_value",
    )
    archive_job(messages_df, str(tmp_path)).run()
    assert len(list(tmp_path.glob("table/*/txn_day=1970-01-01/*.parquet"))) > 1


def test_rows_are_partially_deduplicated_before_state_store(skewed_stream, tmp_path):
    job = append_to_table(
        drop_copies(skewed_stream.where("key = 'hot'"), ["key"]), str(tmp_path)
    )
    query = job.start()
    query.awaitTermination()
    assert job.read().count() == 1
    state_operator = query.recentProgress[0].stateOperators[0]
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_salting_distributes_hot_key_without_replicating_other_keys(skewed):
    salting = Salting(Salting.for_rows(skewed, col("key")).hot, ways=10)
    assert salting.hot == ["hot"]
    salted_df = skewed.withColumn("salt", salting.one_salt("key", "id"))
    replicated_df = (
        skewed.select("key").distinct().withColumn("salt", salting.every_salt("key"))
    )
    assert max(column(salted_df.groupBy("key", "salt").count(), "count")) < 2200
    assert replicated_df.count() == 5000 + 10
    assert salted_df.join(replicated_df, ["key", "salt"]).count() == 60_000


def test_large_csv_among_small_files_is_split_across_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.files.minPartitionNum", 8)
    for index in range(20):
        (tmp_path / f"{index}.csv").write_text(
            "A\n" + f"{'x' * 99}\n" * (1 if index else 60_000)
        )
    records_df = read_folder(spark, str(tmp_path)).records
    assert (
        max(column(records_df.groupBy(spark_partition_id()).count(), "count")) < 15_000
    )


def test_temporary_defaults_preserve_existing_settings_and_are_unset_on_exit(
    spark, setting
):
    setting("spark.txnflow.chosen", "mine")
    with defaults_for_now(
        spark, {"spark.txnflow.chosen": "default", "spark.txnflow.open": "yes"}
    ):
        assert spark.conf.get("spark.txnflow.chosen") == "mine"
        assert spark.conf.get("spark.txnflow.open") == "yes"
    assert spark.conf.get("spark.txnflow.chosen") == "mine"
    assert spark.conf.get("spark.txnflow.open", None) is None


def test_materialize_uses_shared_checkpoint_dir_even_if_another_was_set(
    spark, tmp_path
):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    lineage = materialize(spark.range(10)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
