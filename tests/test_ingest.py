"""Tests for batch, resumable and streaming ingestion. Invalid exports are synthetic."""

import logging
import re
import uuid
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql.functions import lit

from tests.compare import column, rows_of
from tests.samples import RECORD, make_df, profile_body, publish, value, write_export
from txnflow.operators.budget import validate_within_budget
from txnflow.operators.codec import decode_wire_records
from txnflow.operators.profiles import ProfilePool, ProfileService
from txnflow.plans.ingest import (
    InvalidExportError,
    UnusableExport,
    ingest_csv,
    publish_missing,
    read_exports,
)
from txnflow.record import EXPORT_FIELDS, names
from txnflow.sources.batch_tables import BatchTable
from txnflow.sources.csv_files import FILE_ORDER
from txnflow.sources.folder_topic import FolderTopic
from txnflow.sources.http import Response
from txnflow.streaming.file_drops import file_drop_job


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def rejects(tmp_path):
    return str(tmp_path / "rejects")


@pytest.fixture(scope="module")
def pool(spark):
    return ProfilePool(make_df(spark, "body string", [[profile_body()]]))


def make_profile_service(calls_dir, response=Response(200, profile_body().encode())):
    """Return a stub profile service that creates one file in `calls_dir` per request."""
    calls_dir.mkdir()

    def send(method, url, body, timeout):
        (calls_dir / uuid.uuid4().hex).touch()
        return response

    return ProfileService("http://profiles.invalid/", lambda: nullcontext(send))


def published(topic):
    return rows_of(decode_wire_records(topic.read().orderBy("msg_offset")))


def ids(topic):
    return [record["transactionid"] for record in published(topic)]


def test_publishes_valid_rows_unchanged_and_rejects_invalid_rows_with_reasons(
    spark, tmp_path, topic, rejects, caplog
):
    edge_case_row = {
        "location": ' "North",\ntown\\ ',
        "transactiondate": "soon",
        "deviceid": "",
    }
    invalid_row = {
        "transactionid": "T3",
        "transactionamount": "nan",
        "customerage": " ",
    }
    path = write_export(tmp_path / "in.csv", {}, edge_case_row, invalid_row, {})

    with caplog.at_level(logging.DEBUG, "txnflow"):
        counts = ingest_csv(
            path,
            topic,
            make_profile_service(tmp_path / "calls"),
            rejects,
            keep_order=True,
        )

    assert counts == InvalidExportError(read=4, published=3, set_aside=1)
    assert published(topic) == [RECORD, RECORD | edge_case_row, RECORD]
    [rejected] = spark.read.parquet(rejects).collect()
    assert (rejected.transactionid, rejected.record_no) == ("T3", 3)
    assert rejected.faults == [
        ("transactionamount", "invalid", "nan"),
        ("customerage", "empty", " "),
    ]
    assert len(list((tmp_path / "calls").iterdir())) == 4
    log_messages = [
        entry.message for entry in caplog.records if entry.name.startswith("txnflow")
    ]
    assert log_messages == ["read 4, published 3, set aside 1"]


def test_failed_lookup_rejects_row_without_failing_run(spark, tmp_path, topic, rejects):
    failing_service = make_profile_service(
        tmp_path / "calls", Response(None, error="ConnectionError")
    )
    counts = ingest_csv(
        write_export(tmp_path / "in.csv", {}), topic, failing_service, rejects
    )
    assert counts == InvalidExportError(read=1, published=0, set_aside=1)
    assert spark.read.parquet(rejects).first().faults == [("profile", "no_body", None)]


@pytest.mark.parametrize("way", ["whole", "resumed", "watched"])
def test_profile_lookup_uses_one_python_worker_per_task(
    spark, tmp_path, topic, rejects, monkeypatch, capsys, way
):
    original_attach = ProfileService.attach

    def attach_and_explain(self, df):
        enriched_df = original_attach(self, df)
        enriched_df.explain()
        return enriched_df

    monkeypatch.setattr(ProfileService, "attach", attach_and_explain)
    write_export(
        tmp_path / "in/a.csv", {}, {"transactionid": "T2", "location": "two\nlines"}
    )
    path = str(tmp_path / "in")
    service = make_profile_service(tmp_path / "calls")
    if way == "whole":
        ingest_csv(path, topic, service, rejects)
    elif way == "resumed":
        exports_df = read_exports(spark, path, service)
        publish_missing(
            exports_df, topic, service, FILE_ORDER, lambda rejected_df: None
        )
    else:
        file_drop_job(path, topic, service, str(tmp_path / "job")).drain()

    assert sorted(ids(topic)) == ["T1", "T2"]
    assert len(list((tmp_path / "calls").iterdir())) == 2
    assert re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out) == [
        "MapInArrow"
    ]


def test_missing_header_fails_before_writing_output(tmp_path, topic, pool, rejects):
    write_export(tmp_path / "in/good.csv", {})
    write_export(tmp_path / "in/bad.csv", {}, without="IP Address")
    with pytest.raises(UnusableExport, match="bad.csv.*IP Address"):
        ingest_csv(str(tmp_path / "in"), topic, pool, rejects)
    assert topic.published() == 0
    assert not (tmp_path / "rejects").exists()


def test_empty_input_directory_raises(tmp_path, topic, pool, rejects):
    (tmp_path / "in").mkdir()
    with pytest.raises(FileNotFoundError):
        ingest_csv(str(tmp_path / "in"), topic, pool, rejects)


def test_budget_counts_only_valid_rows_and_limits_service_calls(
    tmp_path, topic, rejects
):
    invalid_rows = [{"customerage": "?"}] * 5
    write_export(
        tmp_path / "in/a.csv",
        *invalid_rows,
        *({"transactionid": f"A{n}"} for n in range(200)),
    )
    write_export(tmp_path / "in/b.csv", {"transactionid": "B0"}, *invalid_rows)
    service = make_profile_service(tmp_path / "calls")
    ingest_csv(str(tmp_path / "in"), topic, service, rejects, budget=2, keep_order=True)
    assert ids(topic) == ["A0", "A1", "B0"]
    assert len(list((tmp_path / "calls").iterdir())) < 25


def test_incremental_runs_resume_from_bookmarks(tmp_path, topic, rejects):
    service = make_profile_service(tmp_path / "calls")
    bookmarks = str(tmp_path / "bookmarks")

    def run_ingest(budget):
        counts = ingest_csv(
            str(tmp_path / "in"), topic, service, rejects, budget, True, bookmarks
        )
        return counts.published, counts.set_aside

    rows = [{"transactionid": "A0"}, {"customerage": "?"}, {"transactionid": "A1"}]
    write_export(tmp_path / "in/a.csv", *rows)
    assert [run_ingest(budget=1), run_ingest(budget=1)] == [(1, 0), (1, 1)]
    write_export(tmp_path / "in/a.csv", *rows, {"transactionid": "A2"})
    write_export(tmp_path / "in/b.csv", {"transactionid": "B0"})
    calls_before = len(list((tmp_path / "calls").iterdir()))
    assert [run_ingest(budget=None), run_ingest(budget=None)] == [(2, 0), (0, 0)]
    assert ids(topic) == ["A0", "A1", "A2", "B0"]
    assert len(list((tmp_path / "calls").iterdir())) == calls_before + 2


def test_resume_publishes_latest_valid_version_of_missing_records(
    spark, tmp_path, topic, pool
):
    publish(topic, value(transactionid="T1", customerage="corrupt"))
    versions = [
        {"transactionid": "T2", "transactionamount": amount} for amount in (1, 2, "?")
    ]
    path = write_export(tmp_path / "in.csv", {}, {"transactionid": ""}, *versions)
    df = read_exports(spark, path, pool)
    rejected_dfs = []
    assert [
        publish_missing(df, topic, pool, FILE_ORDER, rejected_dfs.append) for _ in "ab"
    ] == [1, 0]
    assert rejected_dfs[0].first().faults == [("transactionamount", "invalid", "?")]
    assert published(topic)[1:] == [RECORD | versions[1]]


def test_file_drops_are_ingested_once_across_restarts_and_replays(
    spark, tmp_path, topic, pool
):
    def run_job():
        file_drop_job(str(tmp_path / "in"), topic, pool, str(tmp_path / "job")).drain()
        return sorted(ids(topic))

    write_export(tmp_path / "in/1.csv", {}, {}, {"loginattempts": "1.0"})
    write_export(tmp_path / "in/2.csv", {}, without="Channel")
    assert run_job() == ["T1", "T1"]
    (tmp_path / "job/checkpoint/commits/0").unlink()
    write_export(tmp_path / "in/3.csv", {"transactionid": "T2"})
    assert run_job() == ["T1", "T1", "T2"]
    assert BatchTable(spark, str(tmp_path / "job/rejects")).read().count() == 1
    unusable_files_df = BatchTable(spark, str(tmp_path / "job/unusable_files")).read()
    assert column(unusable_files_df, "missing_headers") == ["Channel"]


def test_validation_stops_at_last_budgeted_valid_row_across_passes(
    spark, tmp_path, pool
):
    invalid_rows = [{"customerage": "?"}]
    write_export(
        tmp_path / "in/late.csv", {}, *invalid_rows * 20, {}, *invalid_rows, {}
    )
    write_export(tmp_path / "in/never.csv", *invalid_rows * 30)
    exports_df = read_exports(spark, str(tmp_path / "in"), pool)
    validated_df = validate_within_budget(exports_df, pool, 2, *FILE_ORDER)
    assert column(validated_df, "record_no", *FILE_ORDER) == [
        *range(1, 23),
        *range(1, 31),
    ]


@pytest.mark.parametrize("budget", [60, 50_001])
def test_lookup_count_scales_with_budget_not_file_size(spark, tmp_path, budget):
    response = Response(200, profile_body().encode())

    @contextmanager
    def counting_client():
        requests = []
        yield lambda *request: requests.append(request) or response
        (tmp_path / uuid.uuid4().hex).write_text(str(len(requests)))

    string_cols = (lit(str(RECORD[name])).alias(name) for name in names(EXPORT_FIELDS))
    exports_df = spark.range(250_000).select(
        lit("one").alias("file"), "id", *string_cols
    )
    service = ProfileService("http://profiles.invalid/", counting_client)
    validated_df = validate_within_budget(exports_df, service, budget, "file", "id")
    assert column(validated_df, "id") == list(range(budget))
    requests_per_task = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert sum(requests_per_task) == budget > max(requests_per_task)
