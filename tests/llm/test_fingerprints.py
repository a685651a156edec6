"""Tests that diffs recovered from fingerprints match exact paragraph set differences."""

import numpy as np
import pytest

from tests.llm.texts import documents, edge_case_rows, make_prose
from tests.samples import make_df
from txnflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from txnflow.llm.invertible_bloom import InvertibleBloomTables


def expected_diff(old, new):
    before, after = (
        set(
            np.fromiter(paragraph_digests((text or "").encode()), "u8")
            .view("i8")
            .tolist()
        )
        for text in (old, new)
    )
    jaccard = len(before & after) / len(before | after) if before | after else 1.0
    return jaccard, sorted(before - after), sorted(after - before)


def test_recovers_any_diff_with_proportional_table_width(spark):
    texts = [text for _, text in edge_case_rows()]
    pairs = [(old, new) for old in texts for new in texts]
    pairs += [
        ("a\nb\na\na", "b\n a \n\nc"),
        (make_prose(1, 60_000), make_prose(1, 60_000) + "\nOne more."),
    ]
    for n in range(2, 300):
        pairs.append(
            (
                make_prose(n, 600),
                make_prose(n, 600 - 12 * (n % 50)) + "\n" + make_prose(-1, n),
            )
        )
    df = make_df(spark, "text string, other string", pairs)
    diff_df = df.select(compare_versions("text", other="other"), fingerprint("other"))
    for (old, new), ((old_fingerprint, diff), new_fingerprint) in zip(
        pairs, diff_df.collect(), strict=True
    ):
        assert (diff.likeness, diff.removed, diff.added) == expected_diff(old, new)
        assert diff.fingerprint == new_fingerprint and (
            old_fingerprint == new_fingerprint
        ) == (diff.likeness == 1)
        assert diff.width <= 4 * max(DEFAULT_WIDTH, len(diff.removed + diff.added))


def test_recovers_small_diff_from_stored_fingerprints_alone(spark):
    long_text = make_prose(1, 60_000)
    pairs = [
        (long_text, f"A new opening.\n{long_text}!"),
        (None, "a"),
        (long_text, make_prose(2, 6000)),
    ]
    df = make_df(spark, "text string, other string", pairs)
    stored = df.select(fingerprint("text"), fingerprint("other")).collect()
    fingerprints_df = make_df(spark, "old string, new string", [*stored, (None, None)])
    actual = [
        row[0]
        for row in fingerprints_df.select(compare_fingerprints("old", "new")).collect()
    ]
    assert actual == [
        expected_diff(*pairs[0]),
        expected_diff(*pairs[1]),
        None,
        (1.0, [], []),
    ]


def test_long_single_line_text_is_diffed_by_sentence(spark):
    single_line = " ".join(make_prose(1, 1200).split("\n"))
    pairs = [
        (f"{single_line} Old end.", f"{single_line} New end."),
        ("One. Old end.", "One. New end."),
    ]
    df = make_df(spark, "text string, other string", pairs)
    diff_df = df.select(compare_fingerprints(fingerprint("text"), fingerprint("other")))
    long_diff, short_diff = (row[0] for row in diff_df.collect())
    assert long_diff == (100 / 102, *expected_diff("Old end.", "New end.")[1:])
    assert short_diff.likeness == 0


def test_repeated_short_paragraphs_get_distinct_digests():
    lines = [b"%d" % n for n in range(200)] * 300
    assert len(set(paragraph_digests(b"\n".join(lines)))) == len(lines)


def test_fingerprint_size_is_fixed_and_width_mismatch_raises(spark):
    fingerprints = [
        row[0]
        for row in documents(spark, edge_case_rows())
        .select(fingerprint("text"))
        .collect()
    ]
    assert set(map(len, fingerprints)) == {64 * DEFAULT_WIDTH}
    with pytest.raises(ValueError, match="width"):
        InvertibleBloomTables.parse(fingerprints, 2 * DEFAULT_WIDTH)
