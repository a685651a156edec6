"""Tests for HTTP delivery. Transports and adapters are stubbed, so no connection is opened."""

import json
from collections import defaultdict
from dataclasses import replace

import pytest

from tests.compare import run_reference_query
from txnflow.plans.stages import build_request_payloads
from txnflow.record import names
from txnflow.sources.http import Response, echo_transport, network


def make_json_df(spark, count, num_partitions=1):
    return spark.range(count, numPartitions=num_partitions).selectExpr(
        "id", "to_json(struct(id, 'é' AS text)) AS json"
    )


def test_network_transport_posts_json_and_converts_exceptions_to_responses(monkeypatch):
    requests = pytest.importorskip("requests")
    calls = []

    def fake_send(adapter, request, timeout, **kwargs):
        calls.append(
            (request.method, request.headers.get("Content-Type"), request.body, timeout)
        )
        if request.method == "GET":
            raise requests.ConnectTimeout()
        response = requests.Response()
        response.status_code = 201
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    with network() as send:
        assert send("POST", "http://receiver.invalid/", b"[{}]", 30).status == 201
        assert (
            send("GET", "http://receiver.invalid/", None, 5).error == "ConnectTimeout"
        )
    assert calls == [("POST", "application/json", b"[{}]", 30), ("GET", None, None, 5)]


def test_payloads_group_records_by_offset_range_in_order(spark, medium_dir):
    chunks = defaultdict(dict)
    for row in sorted(
        run_reference_query(medium_dir, "sent_records"),
        key=lambda row: row["msg_offset"],
    ):
        chunk = chunks[row["msg_partition"], row["msg_offset"] // 1000]
        chunk[row["msg_offset"]] = [(name, row[name]) for name in names()]

    payloads = build_request_payloads(spark, medium_dir).collect()
    assert len(payloads) == len(chunks)
    for partition, chunk_no, count, first_offset, last_offset, body in payloads:
        chunk = chunks[partition, chunk_no]
        assert (count, first_offset, last_offset) == (
            len(chunk),
            min(chunk),
            max(chunk),
        )
        assert json.loads(body, object_pairs_hook=list) == list(chunk.values())
