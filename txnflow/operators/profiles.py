"""Enrich transactions with customer profiles from a service, recorded responses or a pool."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    try_variant_get,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from txnflow.functions.documents import parse_json
from txnflow.functions.expressions import let
from txnflow.functions.text import decode_utf8
from txnflow.operators.joins import StaticLookup, prepare_lookup_with_stats
from txnflow.operators.ordering import with_row_number
from txnflow.record import PROFILE_FIELDS, names
from txnflow.session import configure, materialize
from txnflow.sources.http import Response, Transport, network

PROFILE_COLUMNS = names(PROFILE_FIELDS)
LOOKUP_TIMEOUT_SECONDS = 30
# A task flushes its buffered responses as soon as it reaches either limit.
MAX_BATCH_RESPONSES = 1000
MAX_BATCH_BYTES = 4 << 20
# Maximum number of pending requests per thread while waiting for a slow response.
MAX_PENDING_REQUESTS = 32


def http_get(
    df: DataFrame,
    url: Column,
    transport: Transport = network,
    timeout: float = LOOKUP_TIMEOUT_SECONDS,
    in_flight: int = 1,
) -> DataFrame:
    """Fetch `url` for each row, adding `http_status`, `body` and `error`. Failures do not raise.

    Each task runs up to `in_flight` concurrent requests, reuses connections, and emits responses
    in small batches. Every action on the result repeats the requests, so materialize it.
    """
    configure(df.sparkSession)
    schema = StructType([*df.schema]).add("http_status", "integer")
    schema = schema.add("body", "binary").add("error", "string")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with transport() as send, ThreadPoolExecutor(in_flight) as thread_pool:
            for batch in batches:
                requests = (
                    ("GET", request_url, None, timeout)
                    for request_url in batch["_url"].to_pylist()
                )
                if in_flight == 1:
                    responses = (send(*request) for request in requests)
                else:
                    futures = (
                        thread_pool.submit(send, *request) for request in requests
                    )
                    responses = _await_in_order(
                        futures, in_flight * MAX_PENDING_REQUESTS
                    )
                yield from _batch_responses(batch.drop_columns(["_url"]), responses)

    fetched = df.withColumn("_url", url).mapInArrow(fetch_partition, schema)
    return fetched.withColumn("body", decode_utf8(col("body")))


def _await_in_order(
    futures: Iterator[Future[Response]], max_pending: int
) -> Iterator[Response]:
    """Yield responses in request order, with at most `max_pending` requests outstanding."""
    pending = deque(islice(futures, max_pending))
    while pending:
        yield pending.popleft().result()
        pending.extend(islice(futures, 1))


def _batch_responses(
    batch: pa.RecordBatch, responses: Iterator[Response]
) -> Iterator[pa.RecordBatch]:
    """Append the response columns to `batch` and yield it in size-limited chunks.

    Spark sized the input batch before the response sizes were known.
    """
    buffer, buffered_bytes = [], 0
    for processed_count, response in enumerate(responses, 1):
        buffer.append(response)
        buffered_bytes += len(response.body or b"")
        if (
            len(buffer) == MAX_BATCH_RESPONSES
            or buffered_bytes >= MAX_BATCH_BYTES
            or processed_count == batch.num_rows
        ):
            yield (
                batch.slice(processed_count - len(buffer), len(buffer))
                .append_column(
                    "http_status", pa.array((r.status for r in buffer), pa.int32())
                )
                .append_column("body", pa.array((r.body for r in buffer), pa.binary()))
                .append_column(
                    "error", pa.array((r.error for r in buffer), pa.string())
                )
            )
            buffer, buffered_bytes = [], 0


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Replace `body` with `outcome` and the profile fields of its first result.

    The outcome is 'no_body', 'not_json', 'no_result', 'incomplete' or 'ok', and the fields are
    null unless it is 'ok'. The HTTP status is ignored because it does not reliably indicate
    whether the body is valid.
    """

    def extract_profile(document: Column) -> Column:
        results = document["results"]
        field_values = array(
            *(
                try_variant_get(results, f"$[0].{f.source}", "string")
                for f in PROFILE_FIELDS
            )
        )
        failure_reason = (
            when(col("body").isNull(), "no_body")
            .when(document.isNull(), "not_json")
            .when(try_variant_get(results, "$[0]", "variant").isNull(), "no_result")
            .otherwise("incomplete")
        )

        def build_struct(values: Column) -> Column:
            is_complete = size(values) == len(PROFILE_FIELDS)
            return struct(
                when(is_complete, "ok").otherwise(failure_reason).alias("outcome"),
                *(
                    when(is_complete, values[i]).alias(name)
                    for i, name in enumerate(PROFILE_COLUMNS)
                ),
            )

        return let(array_compact(field_values), build_struct)

    profile = let(parse_json(col("body"), "struct<results: variant>"), extract_profile)
    return responses.select("*", inline(array(profile))).drop("body")


class ProfileSource(ABC):
    """A source of customer profiles for ingestion."""

    # Additional CSV columns this source requires, as {header: name}.
    csv_columns: Mapping[str, str] = {}

    @abstractmethod
    def attach(self, df: DataFrame) -> DataFrame:
        """Add `outcome` and the profile fields to each row, as returned by `parse_profiles`."""

    def stage(self, df: DataFrame) -> DataFrame:
        """Prepare rows read directly from CSV for `attach`, without changing the data."""
        return df

    def for_stream(self, sample_df: DataFrame | None = None) -> ProfileSource:
        """Return this source prepared for repeated micro-batches that resemble `sample_df`."""
        return self


@dataclass(frozen=True)
class ProfileService(ProfileSource):
    """Fetches profiles from a web service, with one request per row.

    If `key` is set, the exports must have a column of that name, whose value is appended to `url`.
    """

    url: str
    transport: Transport = network
    timeout: float = LOOKUP_TIMEOUT_SECONDS
    in_flight: int = 1
    key: str | None = None

    @property
    def csv_columns(self) -> Mapping[str, str]:
        return {} if self.key is None else {self.key: "row_id"}

    def attach(self, df: DataFrame) -> DataFrame:
        return parse_profiles(self._ask(df).drop("http_status", "error"))

    def stage(self, df: DataFrame) -> DataFrame:
        # CSV parsing and HTTP requests each need a Python worker. A task doing both would need
        # two at once; materializing in between lets them reuse the same worker.
        return materialize(df)

    def fetch(self, spark: SparkSession, count: int) -> DataFrame:
        """Fetch `count` responses for a `ProfilePool`, which avoids one service call per row."""
        return self._ask(spark.range(count).toDF("row_id"))

    def _ask(self, df: DataFrame) -> DataFrame:
        suffix = [] if self.key is None else [url_encode(col("row_id").cast("string"))]
        url = concat_ws("", lit(self.url), *suffix)
        return http_get(df, url, self.transport, self.timeout, self.in_flight)


class RecordedProfiles(ProfileSource):
    """Replays recorded responses, one per `row_id`, instead of calling the service."""

    csv_columns = {"row_id": "row_id"}

    def __init__(self, responses: DataFrame):
        # Force a sort-merge join: bodies compress so well that their size on disk greatly
        # underestimates the broadcast size.
        self._responses = responses.selectExpr("row_id AS _asked_for", "body").hint(
            "merge"
        )

    def attach(self, df: DataFrame) -> DataFrame:
        join_condition = col("row_id").try_cast("bigint") == col("_asked_for")
        parsed = parse_profiles(df.join(self._responses, join_condition, "left"))
        outcome = expr("if(_asked_for IS NULL, 'no_response', outcome)")
        return parsed.withColumn("outcome", outcome).drop("_asked_for")


class ProfilePool(ProfileSource):
    """Assigns each row one of the complete profiles in `responses`, chosen by hashing `key`.

    The same seed, key and pool always give the same profile, in both batch and streaming jobs.
    """

    def __init__(self, responses: DataFrame, key: str = "transactionid", seed: int = 0):
        complete_profiles = parse_profiles(responses.select("body")).where(
            "outcome = 'ok'"
        )
        pool = prepare_lookup_with_stats(
            with_row_number(complete_profiles, PROFILE_COLUMNS, "_slot")
        )
        if pool.row_count == 0:
            raise ValueError("the profile pool is empty")
        self._pool, self._standing = pool, None
        self._draw = pmod(xxhash64(lit(seed), key), lit(pool.row_count))

    def attach(self, df: DataFrame) -> DataFrame:
        with_slots = df.withColumn("_slot", self._draw)
        if self._standing is None:
            return with_slots.join(self._pool.table, "_slot").drop("_slot")
        return self._standing.attach(with_slots, "inner").drop("_slot")

    def for_stream(self, sample_df: DataFrame | None = None) -> ProfileSource:
        with_slots = (
            None if sample_df is None else sample_df.withColumn("_slot", self._draw)
        )
        prepared = copy(self)
        prepared._standing = StaticLookup(self._pool, ["_slot"], with_slots)
        return prepared
