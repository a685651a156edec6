"""Tests for message encoding and decoding. All corrupted messages are synthetic."""

import json
import random
from datetime import UTC, datetime

from hypothesis import given
from hypothesis import strategies as st

from tests.compare import column, rows_of, run_duckdb_sql
from tests.samples import NOON, RECORD, make_df, messages, profile_body, value
from txnflow.operators.codec import content_hash, decode, encode
from txnflow.operators.letters import parse_dead_letters
from txnflow.operators.profiles import parse_profiles
from txnflow.plans.stages import encode_records
from txnflow.record import FIELDS, names, select_fields, typed_schema

VALUE_STRATEGIES = {
    "string": st.text(max_size=6),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "int": st.integers(-(2**31), 2**31 - 1),
    "timestamp": st.datetimes(timezones=st.just(UTC)),
}
RECORD_STRATEGY = st.fixed_dictionaries(
    {field.name: st.none() | VALUE_STRATEGIES[field.type] for field in FIELDS}
)


def decoded(spark, payloads, fields=FIELDS):
    decoded_df = decode(messages(spark, payloads), fields).orderBy("msg_offset")
    return rows_of(decoded_df.select(*names(fields), "fault"))


@given(records=st.lists(RECORD_STRATEGY, min_size=15, max_size=20))
def test_encode_decode_round_trip(spark, records):
    encoded_df = encode(make_df(spark, typed_schema(), records)).select("msg_value")
    decoded_records = rows_of(decode(encoded_df).drop("msg_value"))
    assert decoded_records == [record | {"fault": None} for record in records]


def test_encoded_message_has_all_fields_in_order_with_explicit_nulls(spark):
    records_df = make_df(
        spark, typed_schema(), [{"transactiondate": NOON, "customerage": 3}]
    )
    payload = json.loads(encode(records_df).first().msg_value)
    assert list(payload) == names()
    non_null_fields = {"transactiondate": "2024-05-01T12:00:00", "customerage": 3}
    assert payload == dict.fromkeys(names()) | non_null_fields


def test_payload_that_is_not_a_single_json_object_decodes_to_nulls(spark):
    valid = value()
    payloads = [
        None,
        b"",
        b"junk",
        b"7",
        b'""',
        b"null",
        valid[:-1],
        b"[%s]" % valid,
        valid + valid,
    ]
    null_record = dict.fromkeys(names()) | {"fault": "not_object"}
    assert decoded(spark, payloads) == [null_record] * len(payloads)


def test_invalid_value_nulls_only_its_field(spark):
    invalid_values = {
        "transactionamount": [
            "1.5",
            "NaN",
            "",
            float("nan"),
            float("-inf"),
            True,
            [1],
            10**400,
        ],
        "customerage": [1.0, "41", 2**31, 10**30, False, {}],
        "transactiondate": ["", "soon", "2024-02-30", "1714564800", 1.5, 10**18, True],
    }
    cases = [
        (name, invalid) for name, values in invalid_values.items() for invalid in values
    ]
    baseline, *actual = decoded(
        spark, [value(), *(value(**{name: invalid}) for name, invalid in cases)]
    )
    assert actual == [
        baseline | {name: None, "fault": "bad_field"} for name, _ in cases
    ]


def test_benign_edge_cases_decode_without_fault(spark):
    cases = {
        b"{}": {},
        b'{"location": null, "other": NaN, "Location": "x", "n": {"location": "y"}}': {},
        b'{"location": "a\xffb"}': {"location": "a�b"},
        b'{"location": 17}': {"location": "17"},
        b'{"transactiondate": 1714564800}': {"transactiondate": NOON},
        b'\n{\n  "transactiondate": "2024-05-01T14:00:00+02:00"\n}\n': {
            "transactiondate": NOON
        },
        b'{"customerage": "bad", "customerage": 2}': {"customerage": 2},
        b'{"customerage": 2, "customerage": null}': {},
        b'{"accountbalance": 123456789012345678901}': {
            "accountbalance": 1.2345678901234568e20
        },
    }
    null_record = dict.fromkeys([*names(), "fault"])
    assert decoded(spark, cases) == [null_record | fields for fields in cases.values()]


def test_only_requested_fields_are_validated(spark):
    records = decoded(spark, [value(customerage="bad")], select_fields("accountid"))
    assert records == [{"accountid": RECORD["accountid"], "fault": None}]


def test_content_hash_distinguishes_corrections_from_resends(spark):
    resends = [
        value(accountbalance=0),
        value(
            accountbalance=-0.0,
            firstname="Other",
            transactiondate="2024-05-01T13:00:00+01:00",
        ),
    ]
    corrections = [
        value(accountbalance=0, location=location)
        for location in ("", None, "northtown")
    ]
    decoded_df = decode(messages(spark, resends + corrections))
    digests = column(
        decoded_df.withColumn("digest", content_hash()), "digest", "msg_offset"
    )
    assert digests[0] == digests[1]
    assert len(set(digests)) == 1 + len(corrections)


def test_stored_records_round_trip_through_python_json_parser(spark, rough_dir):
    def to_json_value(cell):
        return (
            cell.replace(tzinfo=None).isoformat()
            if isinstance(cell, datetime)
            else cell
        )

    stored = run_duckdb_sql(rough_dir, "FROM received_txns").to_pylist()
    encoded = dict(encode_records(spark, rough_dir).collect())
    assert len(encoded) == len(stored)
    for row in stored:
        assert json.loads(encoded[row["arrival_id"]]) == {
            n: to_json_value(row[n]) for n in names()
        }


def test_json_injection_cannot_escape_the_parsing_wrapper(spark):
    suffixes = [
        '],"closed":true} junk',
        '],"items":[%s',
        '],"other":[%s',
        ",%s",
        ",%s]} junk",
        "]}",
    ]

    def make_injections(valid_json):
        return [valid_json + suffix.replace("%s", valid_json) for suffix in suffixes]

    records = decoded(
        spark, [text.encode() for text in make_injections('{"transactionid":"a"}')]
    )
    assert {record["fault"] for record in records} == {"not_object"}
    responses_df = make_df(spark, "body string", zip(make_injections(profile_body())))
    assert set(column(parse_profiles(responses_df), "outcome")) == {"not_json"}
    dead_letters_df = parse_dead_letters(
        make_df(spark, "body string", zip(make_injections("[{}]")))
    )
    assert column(dead_letters_df, "records") == [None] * len(suffixes)


def test_object_detection_matches_python_json_on_fuzzed_messages(spark):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, texts = random.Random(5), []
    for _ in range(3000):
        chars = list('{"transactionid": "a", "x": [1, {"y": null}], "customerage": 41}')
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars) + 1)
            inserted = rng.choices('{}[]",:1 \\', k=rng.randint(0, 2))
            chars[position : position + rng.randint(0, 2)] = inserted
        texts.append("".join(chars))
    records = decoded(spark, [text.encode() for text in texts])
    assert [
        t
        for t, r in zip(texts, records)
        if (r["fault"] != "not_object") != is_object(t)
    ] == []


def test_number_in_string_field_is_preserved_verbatim(spark):
    literals = [
        "1e400",
        "NaN",
        "-Infinity",
        "12345678901234567890.5",
        "1.50",
        "1e-400",
        "7",
        "[1,2]",
    ]
    payloads = [
        b'{"location" : %s,"deviceid":"1.50"}' % literal.encode()
        for literal in literals
    ]
    records = decoded(spark, payloads, select_fields("location", "deviceid"))
    assert records == [
        {"location": literal, "deviceid": "1.50", "fault": None} for literal in literals
    ]
