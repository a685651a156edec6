"""CLI command handlers. Each translates its parsed arguments into a library call."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from txnflow.cli.catalog import REPORTS, STREAM_JOBS
from txnflow.cli.options import (
    UsageError,
    add_endpoint,
    add_ingest_options,
    add_profiles,
    add_relay,
    add_topic,
    get_delivery_folder,
    build_endpoint,
    get_ingest_options,
    instant,
    option,
    path,
    build_profiles,
    build_relay,
    build_topic,
)
from txnflow.fraud.classifier import train_on_store
from txnflow.operators.profiles import ProfileService
from txnflow.plans import compaction, redelivery, republish
from txnflow.plans.end_to_end import ingest_and_relay
from txnflow.plans.ingest import (
    make_parquet_appender,
    ingest_csv,
    publish_missing,
    read_exports,
)
from txnflow.plans.redrive import Redrive
from txnflow.record import EXPORT_FIELDS
from txnflow.sources import csv_files
from txnflow.sources.day_tables import TARGET_FILE_ROWS
from txnflow.sources.tables import read_path, stream_path
from txnflow.streaming.file_drops import file_drop_job
from txnflow.streaming.matching import compute_salts
from txnflow.streaming.progress import ProgressMonitor
from txnflow.streaming.storage import archive_table


def check(spark: SparkSession, args: Namespace) -> None:
    """List each CSV file's missing headers and ragged records, before it is ingested."""
    files = csv_files.read_folder(spark, args.input)
    files.audit([field.source for field in EXPORT_FIELDS]).write.parquet(args.output)


def pool(spark: SparkSession, args: Namespace) -> None:
    """Fetch profiles once, so that ingests can draw from them without calling the service."""
    ProfileService(args.profile_url).fetch(spark, args.count).write.parquet(args.output)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the valid rows of CSV exports to a topic, each with a profile."""
    topic = build_topic(spark, args, args.topic)
    profiles = build_profiles(spark, args)
    ingest_csv(args.input, topic, profiles, args.rejects, **get_ingest_options(args))


def resume(spark: SparkSession, args: Namespace) -> None:
    """Finish an interrupted ingest: publish only the transactions that the topic lacks."""
    topic = build_topic(spark, args, args.topic)
    profiles = build_profiles(spark, args)
    export_rows = read_exports(spark, args.input, profiles)
    publish_missing(
        export_rows,
        topic,
        profiles,
        csv_files.FILE_ORDER,
        make_parquet_appender(args.rejects),
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest each CSV file that appears in a folder, once."""
    topic = build_topic(spark, args, args.topic)
    profiles = build_profiles(spark, args)
    job = file_drop_job(args.input, topic, profiles, args.checkpoint, args.batch_files)
    job.run(args.every)


def relay(spark: SparkSession, args: Namespace) -> None:
    """Post a topic's records to the receiver."""
    job = build_relay(spark, args)
    job.run(args.every, ProgressMonitor(job) if args.monitor else None)


def run(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports, then relay everything that waits on the topic."""
    profiles = build_profiles(spark, args)
    job = build_relay(spark, args)
    ingest_and_relay(
        args.input, profiles, job, args.rejects, **get_ingest_options(args)
    )


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Post the records of dead letters that the receiver still lacks."""
    dead_letters = read_path(spark, args.letters, "dead_letters")
    store = read_path(spark, args.store, "received_txns")
    Redrive(spark, build_endpoint(args), get_delivery_folder(args)).run(
        dead_letters, store
    )


def redeliver(spark: SparkSession, args: Namespace) -> None:
    """Post the retained messages for which the request log shows only failures."""
    messages = build_topic(spark, args, args.topic).read()
    delivery_log = read_path(spark, args.delivery_log, "delivery_log")
    redelivery.redeliver(
        messages, delivery_log, build_endpoint(args), get_delivery_folder(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the store to a new topic in the order of event time."""
    store = read_path(spark, args.store, "received_txns")
    republish.backfill(store, build_topic(spark, args, args.topic))


def rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic to one that is keyed by account."""
    messages = build_topic(spark, args, args.topic).read()
    republish.repartition_by_account(
        messages, build_topic(spark, args, args.to), args.rejects
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the store with only the current version of each transaction."""
    compaction.compact(read_path(spark, args.store, "received_txns"), args.output)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that the archive job has written, day by day."""
    archive_table(spark, args.checkpoint).merge_files(args.file_rows)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a fraud model on the store and the analysts' verdicts, and save it."""
    store = read_path(spark, args.store, "received_txns")
    reviews = read_path(spark, args.reviews, "fraud_reviews")
    train_on_store(store, reviews, args.known_at or datetime.now(UTC)).save(
        spark, args.output
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table or an alert list up to date from a topic."""
    if args.no_run and not args.output:
        raise UsageError("--no-run needs --output")
    build_job = STREAM_JOBS[args.job]
    topic = build_topic(spark, args, args.topic)
    job_params = inspect.signature(build_job).parameters
    job_kwargs = {}
    for name in ("store", "reviews"):
        if name in job_params and getattr(args, name) is None:
            raise UsageError(f"{args.job} needs --{name}")
    if "store" in job_params:
        job_kwargs["store"] = read_path(spark, args.store, "received_txns")
    if "reviews" in job_params:
        job_kwargs["reviews"] = stream_path(spark, args.reviews, "fraud_reviews")
        job_kwargs["salts"] = compute_salts(
            read_path(spark, args.reviews, "fraud_reviews"), topic.read()
        )

    job = build_job(
        messages=topic.read_stream(args.batch_messages),
        folder=args.checkpoint,
        **job_kwargs,
    )
    if not args.no_run:
        job.run(args.every)
    if args.output:
        job.read().write.parquet(args.output)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write an audit, a report or a table of fraud features."""
    REPORTS[args.name](spark, args.tables).write.format(args.format).save(args.output)


_INPUT = path("--input", "a CSV file, or a folder of them")
_OUTPUT = path("--output", "must not exist yet")
_REJECTS = path("--rejects", "the Parquet table that unusable rows are appended to")
_STORE = path("--store", "the Parquet table of the records that the receiver has")
_CHECKPOINT = path(
    "--checkpoint", "the job's own folder, from which a later run resumes"
)
_TRIGGER_INTERVAL = option(
    "--every", "keep running at this interval, such as '5 seconds'", metavar="INTERVAL"
)
_INGEST_OPTIONS = [_INPUT, _REJECTS, add_ingest_options, add_topic, add_profiles]
_DELIVERY_OPTIONS = [_CHECKPOINT, add_endpoint]

COMMANDS = {
    check: [_INPUT, _OUTPUT],
    pool: [
        option("--profile-url", "the service", required=True, metavar="URL"),
        option("--count", "how many responses to fetch", required=True, type=int),
        _OUTPUT,
    ],
    ingest: _INGEST_OPTIONS,
    resume: [_INPUT, _REJECTS, add_topic, add_profiles],
    watch: [
        _INPUT,
        _CHECKPOINT,
        _TRIGGER_INTERVAL,
        option("--batch-files", "at most, per micro-batch", type=int),
        add_topic,
        add_profiles,
    ],
    relay: [
        _TRIGGER_INTERVAL,
        option("--monitor", "record progress and warn of lag", action="store_true"),
        add_topic,
        *_DELIVERY_OPTIONS,
        add_relay,
    ],
    run: [*_INGEST_OPTIONS, *_DELIVERY_OPTIONS, add_relay],
    redrive: [
        path("--letters", "the Parquet table of dead letters"),
        _STORE,
        *_DELIVERY_OPTIONS,
    ],
    redeliver: [
        path("--delivery-log", "the Parquet table of requests"),
        add_topic,
        *_DELIVERY_OPTIONS,
    ],
    backfill: [_STORE, add_topic],
    rekey: [
        option("--to", "the keyed topic", required=True, metavar="TOPIC"),
        _REJECTS,
        add_topic,
    ],
    compact: [_STORE, _OUTPUT],
    merge: [
        path("--checkpoint", "the folder of the archive job"),
        option("--file-rows", "at most, per file", type=int, default=TARGET_FILE_ROWS),
    ],
    train: [
        _STORE,
        path("--reviews", "the Parquet table of verdicts"),
        option(
            "--known-at",
            "use only reviews before this time",
            type=instant,
            metavar="TIME",
        ),
        _OUTPUT,
    ],
    stream: [
        option("job", "one of: %(choices)s", choices=STREAM_JOBS, metavar="JOB"),
        _CHECKPOINT,
        _TRIGGER_INTERVAL,
        option("--batch-messages", "at most, per micro-batch", type=int),
        option("--store", "for upsert, settlement and baseline_alerts", metavar="PATH"),
        option(
            "--reviews",
            "for match_reviews: a folder that files appear in",
            metavar="PATH",
        ),
        option(
            "--output", "write the result here once the backlog is done", metavar="PATH"
        ),
        option("--no-run", "only write out the result so far", action="store_true"),
        add_topic,
    ],
    report: [
        option("name", "one of: %(choices)s", choices=REPORTS, metavar="NAME"),
        path("--tables", "the folder that holds the tables, as <name>.parquet"),
        _OUTPUT,
        option(
            "--format", "of the output", choices=["parquet", "json"], default="parquet"
        ),
    ],
}
