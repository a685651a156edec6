"""Builders for small test inputs. All people, accounts and addresses are synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnflow.record import EXPORT_FIELDS
from txnflow.sources.folder_topic import FolderTopic
from txnflow.sources.tables import SCHEMAS

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
RECORD = {
    "transactionid": "T1",
    "accountid": "A1",
    "transactionamount": 12.5,
    "transactiondate": "2024-05-01 12:00:00",
    "transactiontype": "Debit",
    "location": "Northtown",
    "deviceid": "D1",
    "ipaddress": "192.0.2.1",
    "merchantid": "M1",
    "accountbalance": 100.0,
    "previoustransactiondate": "2024-04-30 08:15:00.250000",
    "channel": "Online",
    "customerage": 41,
    "customeroccupation": "Baker",
    "transactionduration": 30,
    "loginattempts": 1,
    "firstname": "Zoé",
    "lastname": "Sample",
    "gender": "female",
    "picture": "https://example.org/1.jpg",
}


def at(**offset: float) -> datetime:
    """Return NOON shifted by the given `timedelta` arguments."""
    return NOON + timedelta(**offset)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame. `schema` is a DDL string or a table name; missing keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def value(**overrides: object) -> bytes:
    """Serialize RECORD, with `overrides` applied, to a JSON message payload."""
    return json.dumps(RECORD | overrides, default=datetime.isoformat).encode()


def messages(
    spark: SparkSession,
    payloads: Iterable[bytes | None],
    first_offset: int = 0,
    partition: int = 0,
) -> DataFrame:
    """Build consecutive messages for one partition, timestamped one second apart from NOON."""
    rows = (
        (None, payload, "test", partition, offset, at(seconds=offset - first_offset), 0)
        for offset, payload in enumerate(payloads, first_offset)
    )
    return make_df(spark, "topic_messages", rows)


def publish(topic: FolderTopic, *payloads: bytes | None) -> None:
    """Append the payloads to the topic in the given order."""
    topic.append(make_df(topic.spark, "msg_value binary", zip(payloads)).coalesce(1))


def expire_messages(topic: FolderTopic, count: int) -> None:
    """Simulate retention by deleting the segment files that hold the first `count` messages."""
    segments_df = topic.spark.read.parquet(
        f"{topic.path}/segments", recursiveFileLookup=True
    )
    files_df = (
        segments_df.where(f"msg_serial < {count}")
        .select("_metadata.file_path")
        .distinct()
    )
    for (uri,) in files_df.collect():
        Path(urlsplit(uri).path).unlink()


def make_messages(first: int, stop: int) -> list[bytes]:
    """Build valid payloads with transaction IDs from T<first> to T<stop> (exclusive)."""
    return [value(transactionid=f"T{number}") for number in range(first, stop)]


def store(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build `received_txns` rows in arrival order, one per dict of overrides to RECORD."""
    base_record = RECORD | {"transactiondate": NOON, "previoustransactiondate": None}
    rows = (
        base_record
        | {"arrival_id": arrival_id, "received_at": at(seconds=arrival_id)}
        | overrides
        for arrival_id, overrides in enumerate(row_overrides)
    )
    return make_df(spark, "received_txns", rows)


def profile_body(first: str | None = "Zoé") -> str:
    """Build a profile service response body for the person in RECORD, with first name `first`."""
    person = {
        "gender": RECORD["gender"],
        "name": {"first": first, "last": RECORD["lastname"]},
        "picture": {"large": RECORD["picture"]},
    }
    return json.dumps({"results": [person]})


def write_export(path: Path, *row_overrides: dict, without: str = "") -> str:
    """Write a CSV export with one row per dict of overrides to RECORD, and return its path."""
    fields = [field for field in EXPORT_FIELDS if field.source != without]
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(field.source for field in fields)
        writer.writerows(
            [(RECORD | overrides)[field.name] for field in fields]
            for overrides in row_overrides
        )
    return str(path)
