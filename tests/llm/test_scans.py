"""Tests for secret and licence scanning. All keys and passwords are synthetic."""

import random
import re
import string
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import column
from tests.llm.texts import (
    documents,
    edge_case_rows,
    make_prose,
    sample_rows,
    words,
    write_corpus,
)
from tests.samples import make_df
from txnflow.llm.license_scan import LicenseIndex, license_scan, scan_licenses
from txnflow.llm.license_templates import FAMILY_PHRASES, TEMPLATES, LicenseTemplate
from txnflow.llm.randomness import (
    ENCODINGS,
    RANDOMNESS_TESTS,
    detect_encoding,
    compute_surprisals,
)
from txnflow.llm.secret_scan import (
    find_secrets,
    compute_fdr_thresholds,
    mask_secrets,
    secret_scan,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
KNOWN_SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def random_token(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def expected_known_secrets(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            KNOWN_SECRET_PATTERNS.items()
        )
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def test_known_secret_patterns_match_python_reference(spark, small_dir, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "abc",
        "AKIA",
    ]
    parts += ["Z9" * 4, "0af" * 4, "token=token: abcdefg"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(600)]
    texts.append("é token=abcdef " * 20_000)
    rows = [*sample_rows(small_dir), *edge_case_rows(), *enumerate(texts, 10_000)]

    def summarize_spans(doc_id, spans):
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in KNOWN_SECRET_PATTERNS
        )
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()

    scanned = secret_scan(spark, write_corpus(tmp_path, rows)).collect()
    expected = Counter(
        summarize_spans(doc_id, expected_known_secrets(text or ""))
        for doc_id, text in rows
    )
    assert Counter(row[:5] for row in scanned) == expected
    for row in scanned:
        known_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert summarize_spans(row.doc_id, known_spans) == row[:5]


def test_randomness_tests_are_calibrated_and_reject_their_target_patterns(spark):
    def compute_p_values(tokens):
        tokens_df = make_df(spark, "token string", zip(tokens))
        surprisals = tokens_df.select(
            compute_surprisals(col("token"), detect_encoding(col("token")))
        ).collect()
        return np.exp(-np.array([row[0] for row in surprisals]))

    for encoding in ("hex", "base62"):
        rejection_rates = (
            compute_p_values(random_token(n, encoding, 40) for n in range(1500)) < 0.05
        ).mean(0)
        assert all(0.02 < rate < 0.09 for rate in rejection_rates)
    skewed_token = "0f" * 3 + "7" * 20
    english_token = "thisisnotatallarandomtokenbutasentence"
    runs_token = "".join(symbol * 3 for symbol in "eadcfb0123456789")
    p_values = compute_p_values([skewed_token, english_token, runs_token, runs_token])
    assert (
        p_values.shape[1] == len(RANDOMNESS_TESTS) and p_values.diagonal().max() < 1e-4
    )
    assert p_values[2, 0] > 0.9


def test_detects_random_keys_among_long_words_and_identifiers(spark):
    keys = [random_token(n, encoding, 32) for n in range(30) for encoding in ENCODINGS]
    non_secrets = ["".join(words(n, 7)).replace("ö", "o") for n in range(1000)]
    non_secrets += [
        "getElementsByClassName2",
        "src/main/resources/application",
        "A" * 5000,
    ]
    non_secrets += [
        "quarterly-report-2024-final-version",
        string.ascii_letters + string.digits,
    ]
    docs_df = documents(
        spark, enumerate(f"see {token} here" for token in keys + non_secrets)
    )
    flagged_df = find_secrets(docs_df).where("array_contains(secrets.kind, 'random')")
    flagged_ids = set(column(flagged_df, "doc_id"))
    assert len(flagged_ids & set(range(len(keys)))) > 0.95 * len(keys)
    assert len(flagged_ids - set(range(len(keys)))) <= 2


def test_fdr_thresholds_are_computed_per_stratum(spark):
    evidence_level, no_evidence_level = (
        48,
        0,
    )  # Level 48 corresponds to a p-value of 1/64.
    rows = [("keys", evidence_level)] * 9 + [
        ("keys", no_evidence_level),
        ("words", evidence_level),
    ]
    candidates_df = make_df(
        spark, "stratum string, level int", rows + [("words", no_evidence_level)] * 9
    )
    assert compute_fdr_thresholds(candidates_df, 0.05) == {"keys": evidence_level}


def test_masking_covers_overlapping_secrets_and_changes_nothing_else(spark):
    key = "AKIA" + random_token(1, "base32", 16)
    digest = random_token(2, "hex", 32)
    cases = {
        f'😀 token = "{digest}" and\ufeff{key}\ufeff é': '😀 [SECRET]" and\ufeff[SECRET]\ufeff é',
        random_token(3, "base62", 40): "[SECRET]",
        "é passwd=abcdef " * 20_000: "é [SECRET] " * 20_000,
    }
    masked_df = mask_secrets(
        documents(spark, [*edge_case_rows(), *enumerate(cases, 10)])
    )
    expected_df = documents(spark, [*edge_case_rows(), *enumerate(cases.values(), 10)])
    assert masked_df.columns == expected_df.columns
    assert Counter(masked_df.collect()) == Counter(expected_df.collect())


def expected_phrase_matches(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (i, label)
        for phrase, label in FAMILY_PHRASES.items()
        for i in range(len(tokens))
        if tokens[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_family_phrases_match_python_reference(spark, small_dir, tmp_path):
    parts = [
        "MIT",
        "MİT",
        "license",
        "Licenseé",
        "cc",
        "BY",
        "apache",
        "GNU general public",
    ]
    rng = random.Random(2)
    fragments = [part + separator for part in parts for separator in " -_\n\u00a0"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)] + [
        "mit license " * 5000
    ]
    rows = [*sample_rows(small_dir), *edge_case_rows(), *enumerate(texts, 10_000)]
    scanned = license_scan(spark, write_corpus(tmp_path, rows)).collect()
    expected = Counter(
        (doc_id, *expected_phrase_matches(text or "")) for doc_id, text in rows
    )
    assert Counter(row[:6] for row in scanned) == expected
    for row in scanned:
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert 0 <= row.score <= 1


def test_every_template_matches_its_own_notice_at_any_position(spark):
    notices = enumerate(template.text for template in TEMPLATES)
    texts = [
        f"{make_prose(n, n % 3 * 30)} {notice} {make_prose(n, n % 2 * 30)}"
        for n, notice in notices
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        assert TEMPLATES[row.doc_id].label in row.labels and row.score == 1


def test_fuzzy_license_match_requires_word_order_and_key_phrases(spark):
    notice = next(t.text for t in TEMPLATES if t.text.startswith("Permission is"))
    cases = {
        notice.replace("any person", "each and every one").replace("associated ", ""): [
            "mit"
        ],
        notice.replace("without restriction", "with restriction"): [],
        "hereby granted without restriction "
        + " ".join(reversed(notice.split()[4:-2])): [],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"],
        "Released under the GNU Lesser General Public License, version 3.": [
            "lgpl-3.0"
        ],
    }
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    assert column(scanned_df, "labels", "doc_id") == list(cases.values())
    assert 0.6 < column(scanned_df, "score", "doc_id")[0] < 1


@pytest.mark.parametrize(
    "min_score, indexed", [(0.9, {"d"}), (0.5, {"c", "d"}), (0.2, {*"bcd"})]
)
def test_indexes_just_enough_rare_words_to_find_every_match(min_score, indexed):
    idf = {"a": 1, "b": 2, "c": 3, "d": 4}
    index = LicenseIndex.build([LicenseTemplate("x", "a b c d", ())], idf, min_score)
    assert index.postings.keys() == indexed
