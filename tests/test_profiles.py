"""Tests for profile lookup, parsing and sampling. Malformed responses are synthetic."""

import json
import tracemalloc
from collections import Counter
from contextlib import contextmanager, nullcontext
from threading import Barrier

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, rpad

from tests.compare import column, rows_of, run_duckdb_sql, run_reference_query
from tests.samples import make_df, profile_body
from txnflow.operators.profiles import (
    PROFILE_COLUMNS,
    ProfilePool,
    ProfileService,
    RecordedProfiles,
    http_get,
    parse_profiles,
)
from txnflow.plans.stages import enrich_profiles
from txnflow.sources.http import Response
from txnflow.streaming.file_drops import enrich_stream_by_account


def make_responses_df(spark, bodies):
    return make_df(spark, "row_id bigint, body string", enumerate(bodies))


def test_parse_profiles_requires_complete_first_result(spark):
    profile = json.loads(profile_body())["results"][0]
    expected = {
        profile_body(): ("ok", "Zoé"),
        profile_body(first=""): ("ok", ""),
        None: ("no_body", None),
        "<html>": ("not_json", None),
        profile_body()[:-1]: ("not_json", None),
        f"[{profile_body()}]": ("not_json", None),
        json.dumps({"Results": [profile]}): ("no_result", None),
        json.dumps({"results": profile}): ("no_result", None),
        '{"results": []}': ("no_result", None),
        '{"results": [null]}': ("incomplete", None),
        profile_body(first=None): ("incomplete", None),
        json.dumps({"results": [{"name": "x"}, profile]}): ("incomplete", None),
        json.dumps({"results": [profile, 7, {"name": "x"}]}): ("ok", "Zoé"),
    }
    parsed = (
        parse_profiles(make_responses_df(spark, expected)).orderBy("row_id").collect()
    )
    assert [(row.outcome, row.firstname) for row in parsed] == list(expected.values())
    assert all((row.picture is None) == (row.outcome != "ok") for row in parsed)


def test_http_get_returns_response_per_row_without_raising_on_failure(spark):
    def send(method, url, body, timeout):
        return (
            Response(None, error="Timeout")
            if url == "3"
            else Response(200, url.encode())
        )

    df = spark.range(50, numPartitions=2)
    responses_df = http_get(
        df, col("id").cast("string"), lambda: nullcontext(send), in_flight=4
    )
    expected = [
        (3, None, None, "Timeout") if n == 3 else (n, 200, str(n), None)
        for n in range(50)
    ]
    assert sorted(responses_df.collect()) == expected


@pytest.mark.parametrize("in_flight", [1, 2])
@pytest.mark.parametrize(
    "count, body_bytes, most_mb", [(1000, 100_000, 24), (10_001, 10, 2)]
)
def test_http_get_bounds_memory_per_task(spark, in_flight, count, body_bytes, most_mb):
    def send(method, url, body, timeout):
        # Report the task's peak memory usage in bytes through the status code.
        return Response(
            tracemalloc.get_traced_memory()[1], url.encode().ljust(body_bytes)
        )

    @contextmanager
    def memory_tracing_client():
        # Arrow imports pandas on the first array in a process; keep that out of the measurement.
        pa.array([])
        tracemalloc.start()
        try:
            yield send
        finally:
            tracemalloc.stop()

    df = spark.range(count, numPartitions=1)
    responses_df = http_get(
        df, col("id").cast("string"), memory_tracing_client, in_flight=in_flight
    )
    body_matches_id = col("body") == rpad(col("id").cast("string"), body_bytes, " ")
    rows = responses_df.select(
        "id", body_matches_id.alias("own"), "http_status"
    ).collect()
    assert [(row.id, row.own) for row in rows] == [(n, True) for n in range(count)]
    assert max(row.http_status for row in rows) < most_mb << 20


def test_http_get_sends_requests_concurrently(spark):
    @contextmanager
    def barrier_client():
        barrier = Barrier(4, timeout=30)
        yield lambda *request: Response(200 + barrier.wait())

    responses_df = http_get(
        spark.range(2000, numPartitions=1), lit(""), barrier_client, in_flight=4
    )
    assert Counter(column(responses_df, "http_status")) == dict.fromkeys(
        range(200, 204), 500
    )


def test_unrecorded_row_has_no_response_outcome(spark):
    df = make_df(spark, "row_id string", [["0"], ["1"], ["not a number"]])
    enriched_df = RecordedProfiles(make_responses_df(spark, [profile_body()])).attach(
        df
    )
    assert column(enriched_df, "outcome", "row_id") == [
        "ok",
        "no_response",
        "no_response",
    ]


def test_sampling_is_uniform_and_depends_only_on_seed_key_and_pool(spark, as_if_large):
    bodies = [profile_body(f"P{n}") for n in range(40)] + [None, profile_body(None)]
    txns_df = spark.range(8000).selectExpr("string(id) AS transactionid")

    def sample_names(bodies, df, seed):
        pool = ProfilePool(make_responses_df(spark, bodies), seed=seed)
        return column(pool.attach(df), "firstname", "transactionid")

    sampled_names = sample_names(bodies, txns_df, seed=1)
    assert set(sampled_names) == {f"P{n}" for n in range(40)}
    assert all(140 < count < 260 for count in Counter(sampled_names).values())
    assert sample_names(bodies[::-1], txns_df.repartition(3), seed=1) == sampled_names
    assert sample_names(bodies, txns_df, seed=2) != sampled_names


def test_pool_can_be_fetched_from_service(spark):
    response = Response(200, profile_body().encode())
    service = ProfileService(
        "http://profiles.invalid/", lambda: nullcontext(lambda *_: response)
    )
    pool = ProfilePool(service.fetch(spark, count=5))
    txns_df = make_df(spark, "transactionid string", [["T1"], [None]])
    assert column(pool.attach(txns_df), "firstname") == ["Zoé", "Zoé"]


def test_empty_pool_raises(spark):
    with pytest.raises(ValueError, match="empty"):
        ProfilePool(make_responses_df(spark, ["{}", None]))


@pytest.mark.parametrize(
    "query, key",
    [(enrich_profiles, "transactionid"), (enrich_stream_by_account, "accountid")],
)
def test_enriches_every_export_row_with_one_complete_profile_per_key(
    spark, rough_dir, query, key
):
    def get_profile(row):
        return tuple(row[name] for name in PROFILE_COLUMNS)

    rows = rows_of(query(spark, rough_dir))
    parsed = run_reference_query(rough_dir, "parse_profile_responses")
    export_ids = run_duckdb_sql(rough_dir, "SELECT row_id FROM export_rows")[
        "row_id"
    ].to_pylist()
    assert sorted(row["row_id"] for row in rows) == sorted(export_ids)
    assert set(map(get_profile, rows)) <= {
        get_profile(row) for row in parsed if row["outcome"] == "ok"
    }
    assert len({(row[key], get_profile(row)) for row in rows}) == len(
        {row[key] for row in rows}
    )
