"""Tests for the CSV folder reader against Python's csv module. Malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException

from tests.compare import rows_of
from txnflow.sources.csv_files import FILE_ORDER, read_folder

COLUMNS = {"A": "a", "B b": "b"}


def write_and_read_csv(spark, folder, **contents):
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return read_folder(spark, str(folder))


def records(files):
    rows = files.select(COLUMNS).orderBy(*FILE_ORDER).collect()
    return [(row.file.rpartition("/")[2], row.record_no, row.a, row.b) for row in rows]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = write_and_read_csv(
        spark,
        tmp_path,
        first="A,B b\n1,2\n",
        lacking="A,b b\n3,4\n",
        repeated='A,"B b",A\n5,6,7',
        swapped="\r\nextra,B b,A\r\nx,8,9\r\n",
    )
    expected = [
        ("first", 1, "1", "2"),
        ("repeated", 1, "7", "6"),
        ("swapped", 1, "9", "8"),
    ]
    assert records(files) == expected


def test_handles_empty_missing_and_extra_fields(spark, tmp_path):
    files = write_and_read_csv(
        spark, tmp_path, f='A,B b\n,""\n\nshort\n NULL ,a 5" disk\\,surplus\n'
    )
    expected = [
        ("f", 1, "", ""),
        ("f", 2, "short", None),
        ("f", 3, " NULL ", 'a 5" disk\\'),
    ]
    assert records(files) == expected


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_quoted_newlines_are_preserved_across_splits(
    spark, tmp_path, setting, split_bytes
):
    rng, expected = random.Random(1), []
    fragments = ["x", "é🙂", " ", ",", '"', '""', "\n", "\n\n", "\r\n", "\\", '",\n"']
    dialects = [("crlf", "\r\n", csv.QUOTE_MINIMAL), ("lf", "\n", csv.QUOTE_ALL)]
    for name, line_ending, quoting in dialects:
        rows = [
            [
                "".join(rng.choices(fragments, k=rng.choice([0, 2, 5, 90])))
                for _ in COLUMNS
            ]
            for _ in range(40)
        ]
        with (tmp_path / name).open("w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=line_ending, quoting=quoting).writerows(
                [COLUMNS, *rows]
            )
        expected += [(name, record_no, *row) for record_no, row in enumerate(rows, 1)]

    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert records(read_folder(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("split_bytes", [1 << 20, 4 << 20, 64 << 20])
def test_field_can_span_multiple_splits(spark, tmp_path, setting, split_bytes):
    long_field = ("x" * 999 + "\n") * 9000
    setting("spark.sql.files.minPartitionNum", 1)
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    files = write_and_read_csv(
        spark, tmp_path, f=f'A,B b\n1,2\n3,"{long_field}"\n4,5\n'
    )
    assert records(files) == [
        ("f", 1, "1", "2"),
        ("f", 2, "3", long_field),
        ("f", 3, "4", "5"),
    ]
    assert files.audit(list(COLUMNS)).drop("file").collect() == [("ok", "", 0, 3, 0, 0)]


@pytest.mark.parametrize("split_bytes", [23, 1 << 20])
def test_unescaped_quote_handling_matches_python_csv(
    spark, tmp_path, setting, split_bytes
):
    rng = random.Random(2)
    bodies = [
        '1,disk 5"\n2,x\n',
        '1,disk 5"\n2,x\n3,y\n4,disk 3"\n5,z\n',
        '"a"b"c,"d"" \n" e\n',
    ]
    # The last line closes any quoted field that the random text leaves open.
    fuzzed_bodies = (
        "".join(rng.choices('xx,"""\n', k=70)) + '\nend"\n' for _ in range(12)
    )
    contents = {
        f"{n:02}": f'A,B b,"C\n"\n{body}'
        for n, body in enumerate([*bodies, *fuzzed_bodies])
    }
    expected = [
        (name, record_no, row["A"], row["B b"])
        for name, content in contents.items()
        for record_no, row in enumerate(csv.DictReader(io.StringIO(content)), 1)
    ]
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    assert records(write_and_read_csv(spark, tmp_path, **contents)) == expected


def test_audit_covers_every_file(spark, tmp_path):
    files = write_and_read_csv(
        spark,
        tmp_path,
        blank="\n\r\n",
        broken='A,B b\n1,2\n"never closed,2\n',
        headed="B b,A\n",
        misspelt="a,B b,C\n1,2,3\n",
        ragged='A,B b\n1\n1,2,3\n"x\ny",2\n',
        **{"no bytes": ""},
    )
    audit = {
        row.pop("file").rpartition("/")[2]: tuple(row.values())
        for row in rows_of(files.audit(list(COLUMNS)))
    }
    assert audit == {
        "blank": ("empty", "A,B b", 0, 0, 0, 0),
        "broken": ("broken_quotes", "", 0, 1, 0, 0),
        "headed": ("ok", "", 0, 0, 0, 0),
        "misspelt": ("missing_headers", "A", 2, 1, 0, 0),
        "ragged": ("ok", "", 0, 3, 1, 1),
        "no%20bytes": ("empty", "A,B b", 0, 0, 0, 0),
    }


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_folder(spark, str(tmp_path / "absent"))
