"""Edge-case variants of the sample tables. All data issues injected here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnflow.record import EXPORT_FIELDS, names
from txnflow.sources.tables import SCHEMAS

NULLABLE_COLUMNS = {
    "export_rows": [field.export_column for field in EXPORT_FIELDS],
    "profile_responses": ["http_status", "body"],
    "topic_messages": ["msg_value"],
    "received_txns": names(),
    "delivery_log": ["http_status", "elapsed_ms"],
    "dead_letters": ["http_status", "body"],
    "fraud_reviews": ["transactionid", "is_fraud"],
}
# Fraction of rows assigned the hot key, per column.
HOT = {
    "accountid": 0.35,
    "merchantid": 0.35,
    "ipaddress": 0.35,
    "deviceid": 0.1,
    "transactionid": 0.15,
    "transaction_id": 0.15,
}
TABLES_WITH_DUPLICATES = {"delivery_log", "dead_letters", "fraud_reviews"}


def write_messy_dataset(source: str, target: Path) -> str:
    """Write shuffled tables with hot keys, tied timestamps, extra nulls, resends and duplicates."""
    rng = random.Random(7)

    def inject_data_issues(name: str, rows: list[dict]) -> list[dict]:
        # Rows that share an id must stay identical, so add duplicates only after mutating rows.
        rows = list({tuple(row.values()): row for row in rows}.values())
        for row in rows:
            for column, fraction in HOT.items():
                if rng.random() < fraction:
                    _set_hot_key(row, column)
            if row.get("transactiondate") and rng.random() < 0.3:
                row["transactiondate"] = row["transactiondate"].replace(
                    hour=12, minute=0, second=0, microsecond=0
                )
                row["transactionamount"] = 25.0
            row.update(
                {c: None for c in NULLABLE_COLUMNS.get(name, ()) if rng.random() < 0.03}
            )
        if name == "topic_messages":
            resent_payloads = [row["msg_value"] for row in rng.sample(rows, 10)]
            for row in rng.sample(rows, len(rows) // 6):
                row["msg_value"] = rng.choice(resent_payloads)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 3)
        return rng.sample(rows, len(rows))

    return _copy_tables(source, target, inject_data_issues)


def write_empty_dataset(source: str, target: Path) -> str:
    """Write empty tables with the same schemas as the source."""
    return _copy_tables(source, target, lambda name, rows: [])


def _set_hot_key(row: dict, column: str) -> None:
    if column in row:
        row[column] = "HOT"
    elif row.get("msg_value"):
        field_pattern = rb'("%s": )"\w+"' % column.encode()
        row["msg_value"] = re.sub(field_pattern, rb'\1"HOT"', row["msg_value"])


def _copy_tables(
    source: str, target: Path, transform: Callable[[str, list[dict]], list[dict]]
) -> str:
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        transformed = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed, target / f"{name}.parquet")
    return str(target)
