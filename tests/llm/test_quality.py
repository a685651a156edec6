"""Quality rule and classifier tests using reference counts, known accuracies and held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import column
from tests.llm.texts import (
    documents,
    make_low_quality_text,
    edge_case_rows,
    make_prose,
    sample_rows,
)
from tests.samples import make_df
from txnflow.llm.additive_model import AdditiveModel, BoostingParams
from txnflow.llm.corpus import read_labels
from txnflow.llm.quality_classifier import (
    filter_by_score,
    quality_classifier,
    quality_score,
    train_quality_model,
)
from txnflow.llm.quality_rules import (
    LabelModel,
    evaluate_quality_rules,
    filter_by_rules,
    quality_rules,
)
from txnflow.llm.text_features import FEATURES, extract_text_features


def expected_base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_counts_match_python_reference(spark, small_dir):
    edge_texts = [
        "a a a",
        "a a a a",
        "a b\n\n\na b\na b\r\n \n ",
        "ab c d a bc d",
        "x y z " * 30_000,
    ]
    rows = [*sample_rows(small_dir), *edge_case_rows(), *enumerate(edge_texts, 10)]
    results = evaluate_quality_rules(documents(spark, rows)).collect()
    expected = Counter(
        (doc_id, *expected_base_counts(text or "")) for doc_id, text in rows
    )
    assert Counter(row[:7] for row in results) == expected
    assert not any(row.kept and row.base_failed for row in results)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.7])
    accuracy_on_bad = np.array([0.9, 0.8, 0.85, 0.6, 0.7])
    is_good = rng.random((50_000, 1)) < 0.6
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.6, abs=0.05)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.05)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.13)


def test_rules_agree_with_unseen_labels(spark, medium_dir):
    labels = read_labels(spark, medium_dir).withColumnRenamed("quality", "label")
    result_df = (
        quality_rules(spark, medium_dir).where("n_words >= 50").join(labels, "doc_id")
    )
    assert result_df.selectExpr("avg(int(kept = (label = 1)))").first()[0] > 0.99


@pytest.mark.parametrize("bad", [0, 20])
def test_keeps_clean_documents_that_fail_one_rule(spark, bad):
    repeated_line_text = make_prose(0) + "\nAmen." * 9
    clean = [(0, repeated_line_text), *((n, make_prose(n)) for n in range(1, 60))]
    docs = documents(
        spark, clean + [(100 + n, make_low_quality_text(n)) for n in range(bad)]
    )
    assert (
        evaluate_quality_rules(docs).where("doc_id = 0").first().voted_against
        == "repeated_lines"
    )
    filtered_df = filter_by_rules(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect()) == docs.where("doc_id < 100").collect()


def test_features_are_normalized_by_text_size():
    features = extract_text_features(pa.array([None, "", "go go GO!\n\ngo go GO!"]))
    assert not features[:2].any()
    expected = dict(
        upper_case=0.2, doubled_words=2 / 6, repeated_phrases=0.25, repeated_lines=0.5
    )
    assert {
        name: features[2, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:5000], labels[:5000], BoostingParams(pairs=n_pairs)
        )
        model = AdditiveModel.from_json(model.to_json())
        return model, np.mean(
            (model.probability(features[5000:]) > 0.5) == labels[5000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3)
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.85


def test_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = read_labels(spark, medium_dir)
    scored_df = quality_classifier(spark, medium_dir).join(labels, "doc_id", "left")
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        r.predicted == r.quality for r in rows if r.held_out and r.quality is not None
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97


def test_training_and_scoring_handle_edge_case_documents_and_labels(spark):
    rows = [
        (100 + n, make_low_quality_text(n) if n < 40 else make_prose(n, n))
        for n in range(200)
    ] + edge_case_rows()
    label_rows = [(100 + n, int(n >= 40)) for n in range(0, 200, 3)]
    label_rows += [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (999, 0),
    ]
    docs = documents(spark, rows)
    labels = make_df(spark, "doc_id bigint, quality int", label_rows)
    model = train_quality_model(docs, labels, max_rows=60)
    filtered_df = filter_by_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert column(filtered_df.where("doc_id BETWEEN 100 AND 299"), "doc_id") == list(
        range(140, 300)
    )
    assert docs.where(quality_score(model).between(0, 1)).count() == len(rows)
    untrained = train_quality_model(docs, labels.limit(0))
    assert docs.select(quality_score(untrained)).distinct().collect() == [(0.5,)]
