"""Ingest job: read CSV exports, cast columns, enrich with profiles and publish as JSON."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from txnflow.functions.text import non_empty
from txnflow.operators.bookmarks import Bookmarks
from txnflow.operators.budget import validate_within_budget
from txnflow.operators.codec import decode, encode_message_value
from txnflow.operators.profiles import ProfileSource
from txnflow.operators.validation import (
    accepted,
    enrich_and_validate,
    is_publishable,
    get_rejected_rows,
)
from txnflow.operators.versions import latest_per_key
from txnflow.record import EXPORT_FIELDS, select_fields
from txnflow.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from txnflow.sources.csv_files import FILE_ORDER, read_folder
from txnflow.sources.topics import Topic

log = logging.getLogger(__name__)


class UnusableExport(ValueError):
    """Raised when an input file is empty, lacks a required header or has an unterminated quote."""


@dataclass(frozen=True)
class InvalidExportError:
    """Row counts for an ingest run: read = published + set_aside (rejected)."""

    read: int
    published: int
    set_aside: int


def ingest_csv(
    path: str,
    topic: Topic,
    profiles: ProfileSource,
    rejects_path: str,
    budget: int | None = None,
    keep_order: bool = False,
    bookmarks_path: str | None = None,
) -> InvalidExportError:
    """Publish the CSV rows at `path` with valid numeric fields and a successful profile lookup.

    Rejected rows are appended in full, with their rejection reasons, to the Parquet table at
    `rejects_path`. `budget` limits the messages per file, and `keep_order` publishes in file
    order at the cost of a sort. Each run starts from the beginning unless runs share a
    `bookmarks_path`. A missing file or header fails the run before anything is written.
    """
    input_df = read_exports(topic.spark, path, profiles)
    bookmarks = None
    if bookmarks_path is not None:
        bookmarks = Bookmarks(topic.spark, bookmarks_path, *FILE_ORDER)
        input_df = bookmarks.remaining(input_df)
    if budget is None:
        validated_df = enrich_and_validate(profiles.stage(input_df), profiles)
    else:
        input_df = validated_df = validate_within_budget(
            input_df, profiles, budget, *FILE_ORDER
        )
    counts = publish(
        validated_df,
        topic,
        make_parquet_appender(rejects_path),
        FILE_ORDER if keep_order else (),
    )
    if bookmarks is not None:
        bookmarks.advance(input_df)
    return counts


def get_required_columns(profiles: ProfileSource) -> dict[str, str]:
    """Return a mapping of required CSV headers to column names."""
    return {field.source: field.name for field in EXPORT_FIELDS} | dict(
        profiles.csv_columns
    )


def read_exports(spark: SparkSession, path: str, profiles: ProfileSource) -> DataFrame:
    """Read all files at `path` as string columns. Raise if there are none or any is invalid."""
    files = read_folder(spark, path)
    column_mapping = get_required_columns(profiles)
    if files.file_count == 0:
        raise FileNotFoundError(f"no files in {path}")
    invalid_file = files.check(list(column_mapping)).where("status <> 'ok'").first()
    if invalid_file is not None:
        raise UnusableExport(
            f"{invalid_file.file}: {invalid_file.status} ({invalid_file.missing_headers})"
        )
    return files.select(column_mapping)


def publish(
    validated_df: DataFrame,
    topic: Topic,
    set_aside: Callable[[DataFrame], object],
    order: Sequence[str] = (),
    token: str | None = None,
) -> InvalidExportError:
    """Pass rejected rows to the `set_aside` callback and append accepted rows to the topic."""
    # Materialize so both outputs see the same lookups and the profile service is not called again.
    validated_df, metrics = materialize_with_metrics(
        validated_df, read=F.count("*"), published=count_if(is_publishable())
    )
    set_aside(get_rejected_rows(validated_df))
    accepted_df = accepted(validated_df)
    topic.append(accepted_df, order, token, encode_message_value(accepted_df))
    counts = InvalidExportError(
        **metrics, set_aside=metrics["read"] - metrics["published"]
    )
    log.info(
        "read %d, published %d, set aside %d",
        counts.read,
        counts.published,
        counts.set_aside,
    )
    return counts


def make_parquet_appender(path: str) -> Callable[[DataFrame], None]:
    """Return a `set_aside` callback that appends rows to the Parquet table at `path`."""
    return lambda df: df.write.mode("append").parquet(path)


def publish_missing(
    raw_df: DataFrame,
    topic: Topic,
    profiles: ProfileSource,
    order: Sequence[str],
    set_aside: Callable[[DataFrame], object],
) -> int:
    """Resume an interrupted ingest by publishing only transactions not yet in the topic.

    Accepted rows are deduplicated by ID, keeping the latest by `order`. Rejected rows are passed
    to `set_aside`. Rows without an ID cannot be matched against the topic and are skipped.
    Return the number of messages published.
    """
    published_ids_df = (
        decode(topic.read(), select_fields("transactionid"))
        .select("transactionid")
        .distinct()
    )
    missing_df = raw_df.where(non_empty("transactionid")).join(
        published_ids_df, "transactionid", "anti"
    )
    validated_df = materialize(
        enrich_and_validate(profiles.stage(missing_df), profiles)
    )
    set_aside(get_rejected_rows(validated_df))
    pending_df, count = materialize_with_count(
        latest_per_key(accepted(validated_df), ["transactionid"], order)
    )
    if count:
        topic.append(pending_df, value=encode_message_value(pending_df))
    log.info("published %d missing transactions", count)
    return count
