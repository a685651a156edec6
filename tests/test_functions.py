"""Tests for column expressions. All malformed numbers, dates and bytes are synthetic."""

from datetime import UTC, datetime

from pyspark.sql.functions import col

from tests.samples import make_df
from txnflow.functions.dates import format_iso, from_epoch_seconds, parse_timestamp
from txnflow.functions.documents import parse_json
from txnflow.functions.numbers import parse_double, parse_int
from txnflow.functions.text import decode_utf8, encode_utf8, label


def assert_maps(spark, function, expected, input_type="string"):
    input_df = make_df(spark, f"given {input_type}", zip(expected))
    results = (
        input_df.select("given", function(col("given")).alias("got"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(results["given"], results["got"])) == expected


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "12": 12,
        " 12.5\t\n": 12.5,
        "+7": 7,
        "5.": 5,
        ".5": 0.5,
        "-1E3": -1000,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "1e",
        "nan",
        "inf",
        "1e999",
        "1,5",
        "1_000",
        "1.5d",
        "0x1p3",
        "１",
    ]
    assert_maps(spark, parse_double, valid | dict.fromkeys(invalid))


def test_parse_int_accepts_only_ascii_digits_in_int32_range(spark):
    valid = {
        "007": 7,
        "\v-3\f": -3,
        "+0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "-",
        "12.0",
        "1e2",
        "1_0",
        "2147483648",
        "1 2",
        "\N{NO-BREAK SPACE}1",
        "٣",
    ]
    assert_maps(spark, parse_int, valid | dict.fromkeys(invalid))


def test_timestamps_format_as_utc_iso_and_omit_zero_fractional_seconds(spark):
    valid = {
        "2024-06-06": "2024-06-06T00:00:00",
        "2024-06-06 11:41:05": "2024-06-06T11:41:05",
        "2024-06-06T11:41:05.000Z": "2024-06-06T11:41:05",
        "2024-06-06T11:41:05.5": "2024-06-06T11:41:05.500000",
        "2024-06-06 01:00:00.000001+02:00": "2024-06-05T23:00:00.000001",
        "0900-01-01": "0900-01-01T00:00:00",
    }
    invalid = [
        None,
        "",
        "now",
        "12:30",
        "06/06/2024 11:41",
        "2024-02-30",
        "2024-06-06 25:00:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert_maps(spark, lambda text: format_iso(parse_timestamp(text)), expected)


def test_out_of_range_epoch_seconds_return_null_without_raising(spark):
    expected = {0: datetime(1970, 1, 1, tzinfo=UTC), 2**62: None, -(2**62): None}
    assert_maps(spark, from_epoch_seconds, expected, "bigint")


def test_utf8_round_trip_replaces_only_invalid_bytes(spark):
    expected = {"é🙂".encode(): "é🙂".encode(), b"a\xffb": "a�b".encode(), None: None}
    assert_maps(spark, lambda data: encode_utf8(decode_utf8(data)), expected, "binary")


def test_labels_ignore_case_and_padding(spark):
    expected = {" ATM ": "atm", "  ": "unknown", "": "unknown", None: "unknown"}
    assert_maps(spark, lambda _: label("given"), expected)


def test_parse_json_requires_exactly_one_complete_value(spark):
    invalid = [
        None,
        "",
        "[1",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "['1']",
        "{}",
        "null",
    ]
    expected = {" [1,\n2] ": [1, 2], "[]": []} | dict.fromkeys(invalid)
    assert_maps(spark, lambda text: parse_json(text, "array<int>"), expected)
