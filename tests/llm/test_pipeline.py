"""End-to-end tests for the corpus pipeline. The secrets in the test data are fake."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import (
    make_low_quality_text,
    reference_token_ids,
    edge_case_rows,
    make_prose,
    write_corpus,
)
from tests.samples import make_df
from txnflow.llm import (
    bpe,
    jaccard_join,
    license_scan,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    tiered_packing,
    token_matrices,
)
from txnflow.llm.corpus import read_documents


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {100 + n: make_prose(100 + n, 100 + n) for n in range(120)}
    low_quality = {300 + n: make_low_quality_text(n) for n in range(60)}
    unlabelled = {
        400: make_prose(400, 20),
        401: clean[100],
        402: clean[219] + " One more.",
    }
    unlabelled[403] = make_prose(403) + "\nUse token=abcdef123456 to enter."
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    data_dir = write_corpus(
        tmp_path,
        [*(clean | low_quality | unlabelled).items(), *edge_case_rows()[:10]],
        labels,
    )

    packed = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = clean | {
        403: make_prose(403) + "\nUse [SECRET] to enter.",
        None: make_prose(1),
        4: make_prose(2),
    }
    encoded = reference_token_ids(bpe.WORD_TOKENIZER, expected.values())
    assert packed.pop(5).count(1) == 2
    assert packed == {doc_id: [*ids, 1] for doc_id, ids in zip(expected, encoded)}


def test_masking_preserves_schema_and_recomputes_n_chars(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, "é secret=abcdefghijkl"), (2, "plain"), (3, None)]
    )
    docs = read_documents(spark, data_dir)
    masked_df = corpus_pipeline.remove_secrets(spark, docs, data_dir)
    assert masked_df.dtypes == docs.dtypes
    expected = [(1, "é [SECRET]", 10), (2, "plain", 5), (3, None, None)]
    assert sorted(row[:3] for row in masked_df.collect()) == expected


def test_invalid_utf8_text_is_masked_at_correct_offset_and_packed(spark):
    # Synthetic test data with invalid UTF-8.
    rows = [(1, b"\xf0\x9f caf\xe9 token=abcdefgh end"), (2, b"caf\xe9 end")]
    docs = make_df(spark, "doc_id bigint, data binary", rows).selectExpr(
        "*", "string(data) AS text"
    )
    masked_df = corpus_pipeline.remove_secrets(spark, docs, "unused")
    pieces = (
        corpus_pipeline.pack_sequences(spark, masked_df, "unused")
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_token_ids(
        bpe.WORD_TOKENIZER, ["\ufffd caf\ufffd [SECRET] end", "caf\ufffd end"]
    )
    assert [
        np.frombuffer(piece.ids, "<u4")[:-1].tolist() for piece in pieces
    ] == expected


@pytest.mark.parametrize(
    "job",
    [
        bpe.bpe_round_trip,
        jaccard_join.jaccard_join,
        license_scan.license_scan,
        quality_classifier.quality_classifier,
        quality_rules.quality_rules,
        secret_scan.secret_scan,
        sharding.balanced_sharding,
        tiered_packing.tiered_packing,
        token_matrices.token_matrices,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
