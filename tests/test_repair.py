"""Tests for message repair. Malformed messages are synthetic."""

import json
from contextlib import suppress

from tests.compare import column, rows_of, run_duckdb_sql, run_reference_query
from tests.samples import NOON, messages, value
from txnflow.operators.codec import decode
from txnflow.operators.repair import repair
from txnflow.plans.stages import repair_messages
from txnflow.record import names


def test_repairs_only_unambiguous_fields(spark):
    cases = {
        b'{"transaction_id": "T1", "IP Address": ""}': {
            "transactionid": "T1",
            "ipaddress": "",
        },
        b'{"transactionamount": "1.5", "customerage": 39.0}': {
            "transactionamount": 1.5,
            "customerage": 39,
        },
        b'[{"TransactionDate": "2024-05-01 12:00:00"}]': {"transactiondate": NOON},
        b'{"Channel": "ATM", "CHANNEL": "ATM", "channel": null}': {"channel": "ATM"},
        b'{"Channel": "ATM", "CHANNEL": "Branch"}': {},
        b'{"meta": {"channel": "beta"}}': {},
        b'{"customerage": 39.5, "accountbalance": "12,50", "transactionamount": NaN}': {},
        b'{"transactiondate": "05/06/2024 11:41"}': {},
        b'[{"channel": "ATM"}, {"channel": "ATM"}]': {},
        b'{"channel": "ATM"': {},
        None: {},
    }
    records = rows_of(repair(decode(messages(spark, cases))).orderBy("msg_offset"))
    for record, expected in zip(records, cases.values(), strict=True):
        assert {
            name: record[name] for name in names() if record[name] is not None
        } == expected
        assert record["repaired_fields"] == ",".join(expected)


def test_topic_repair_recovers_missing_ids_and_preserves_existing_values(
    spark, medium_dir
):
    def index_by_partition_offset(rows):
        return {(row["msg_partition"], row["msg_offset"]): row for row in rows}

    repaired = index_by_partition_offset(rows_of(repair_messages(spark, medium_dir)))
    decoded = index_by_partition_offset(
        run_reference_query(medium_dir, "decoded_records")
    )
    for position, record in repaired.items():
        changed_fields = [
            name for name in names() if record[name] != decoded[position][name]
        ]
        assert changed_fields == record["repaired_fields"].split(",")
        assert all(decoded[position][name] is None for name in changed_fields)

    expected_ids = {}
    raw_messages = index_by_partition_offset(
        run_duckdb_sql(medium_dir, "FROM topic_messages").to_pylist()
    )
    for position, message in raw_messages.items():
        with suppress(TypeError, ValueError):
            match json.loads(message["msg_value"]):
                case {"transaction_id": str(txn_id)} | [{"transactionid": str(txn_id)}]:
                    expected_ids[position] = txn_id
    assert expected_ids
    assert {
        position: repaired[position]["transactionid"] for position in expected_ids
    } == expected_ids
