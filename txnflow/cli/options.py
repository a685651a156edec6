"""Shared CLI option groups, and builders for the objects they configure."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, get_args

from pyspark.sql import SparkSession

from txnflow.operators.delivery import (
    HEALTH_PATH,
    MAX_REQUEST_RECORDS,
    REQUEST_TIMEOUT_SECONDS,
    Endpoint,
)
from txnflow.operators.profiles import (
    ProfilePool,
    ProfileSource,
    ProfileService,
    RecordedProfiles,
)
from txnflow.operators.repair import repair
from txnflow.sources import http
from txnflow.sources.folder_topic import SEGMENT_ROWS, FolderTopic
from txnflow.sources.tables import read_path
from txnflow.sources.topics import DEFAULT_TOPIC, KafkaTopic, Topic
from txnflow.streaming.relay import MAX_BATCH_MESSAGES, OnCorrupt, OnFailure, Relay
from txnflow.streaming.scoring import with_scores

KAFKA_SCHEME = "kafka://"

OptionGroup = Callable[[ArgumentParser], object]


class UsageError(ValueError):
    """Raised for an invalid combination of CLI options."""


def option(name: str, help: str, **kwargs: Any) -> OptionGroup:
    """Return an option group that adds a single argument to a parser."""
    return lambda parser: parser.add_argument(name, help=help, **kwargs)


def path(name: str, help: str) -> OptionGroup:
    """Return a required option for a path on any file system that Spark can access."""
    return option(name, help, required=True, metavar="PATH")


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE` into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def add_topic(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    group.add_argument(
        "--topic",
        required=True,
        help=f"{KAFKA_SCHEME}HOST:PORT[,HOST:PORT][/NAME], or a folder",
    )
    group.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="partitions of the topic that is written",
    )
    group.add_argument(
        "--segment-rows",
        type=int,
        default=SEGMENT_ROWS,
        help="messages per file of a folder",
    )
    group.add_argument(
        "--kafka-option",
        type=assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to Spark's Kafka connector; may be repeated",
    )


def build_topic(spark: SparkSession, args: Namespace, address: str) -> Topic:
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(
            spark, address, DEFAULT_TOPIC, args.partitions, args.segment_rows
        )
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    kafka_options = dict(args.kafka_option)
    return KafkaTopic(
        spark, servers, name or DEFAULT_TOPIC, args.partitions, kafka_options
    )


def add_ingest_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("which rows")
    group.add_argument(
        "--budget", type=int, help="publish only this many rows of each file"
    )
    group.add_argument(
        "--keep-order", action="store_true", help="publish in file order"
    )
    group.add_argument(
        "--bookmarks",
        metavar="PATH",
        help="go on where the last run with this folder stopped",
    )


def get_ingest_options(args: Namespace) -> dict[str, Any]:
    return {
        "budget": args.budget,
        "keep_order": args.keep_order,
        "bookmarks_path": args.bookmarks,
    }


def add_profiles(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("profiles")
    source = group.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--profile-url", metavar="URL", help="a service to ask once per row"
    )
    source.add_argument(
        "--profile-pool", metavar="PATH", help="stored responses to draw from"
    )
    source.add_argument(
        "--recorded-profiles",
        metavar="PATH",
        help="stored responses to look up by the row_id column of the exports",
    )
    group.add_argument(
        "--draw-per",
        choices=["transactionid", "accountid"],
        default="transactionid",
        help="rows that agree in this field draw the same profile from the pool",
    )
    group.add_argument(
        "--in-flight", type=int, default=1, help="lookups per task at a time"
    )
    group.add_argument("--seed", type=int, default=0, help="of the draws from the pool")


def build_profiles(spark: SparkSession, args: Namespace) -> ProfileSource:
    if args.profile_url:
        return ProfileService(args.profile_url, in_flight=args.in_flight)
    responses = read_path(
        spark, args.profile_pool or args.recorded_profiles, "profile_responses"
    )
    if args.profile_pool:
        return ProfilePool(responses, args.draw_per, args.seed)
    return RecordedProfiles(responses)


def add_endpoint(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("receiver")
    group.add_argument(
        "--endpoint", required=True, metavar="URL", help="where records are posted"
    )
    group.add_argument(
        "--health-url",
        default=HEALTH_PATH,
        metavar="URL",
        help="may be relative to the endpoint",
    )
    group.add_argument(
        "--timeout",
        type=float,
        default=REQUEST_TIMEOUT_SECONDS,
        help="seconds per request",
    )
    group.add_argument(
        "--request-records",
        type=int,
        default=MAX_REQUEST_RECORDS,
        help="at most, per request",
    )
    group.add_argument(
        "--connections", type=int, help="at most, from the whole cluster"
    )
    group.add_argument(
        "--retries", type=int, default=0, help="after no answer, 429 or 5xx"
    )
    group.add_argument(
        "--dry-run",
        action="store_true",
        help="post nothing, and keep the bodies in the receipts below <checkpoint>/dry-run",
    )


def build_endpoint(args: Namespace) -> Endpoint:
    return Endpoint(
        args.endpoint,
        transport=http.echo_transport() if args.dry_run else http.network,
        health_url=args.health_url,
        timeout=args.timeout,
        max_records=args.request_records,
        max_connections=args.connections,
        retries=args.retries,
    )


def get_delivery_folder(args: Namespace) -> str:
    """Return the checkpoint path, isolating dry runs so their records don't count as delivered."""
    return f"{args.checkpoint}/dry-run" if args.dry_run else args.checkpoint


def add_relay(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("relay")
    group.add_argument(
        "--batch-messages",
        type=int,
        default=MAX_BATCH_MESSAGES,
        help="at most, per micro-batch; 0 for no limit",
    )
    group.add_argument(
        "--on-failure",
        choices=get_args(OnFailure),
        default="fail",
        help="what a refused or unanswered request leads to",
    )
    group.add_argument(
        "--on-corrupt",
        choices=get_args(OnCorrupt),
        default="keep",
        help="whether a corrupt message is sent with nulls or held back",
    )
    group.add_argument(
        "--repair",
        action="store_true",
        help="also read renamed keys and quoted numbers",
    )
    group.add_argument(
        "--model",
        metavar="PATH",
        help="send this fraud model's score as well; implies quarantine",
    )


def build_relay(spark: SparkSession, args: Namespace) -> Relay:
    relay = Relay(
        build_topic(spark, args, args.topic),
        build_endpoint(args),
        get_delivery_folder(args),
        args.batch_messages or None,
        args.on_failure,
        args.on_corrupt,
        prepare=[repair] if args.repair else [],
    )
    return with_scores(relay, args.model) if args.model else relay
