"""Tests for BPE encoding and decoding, with the tokenizers library as the reference."""

import json
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.texts import (
    documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
    sample_rows,
    write_corpus,
)
from tests.samples import make_df
from txnflow.llm import bpe
from txnflow.llm.bpe import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    Encoder,
    Tokenizer,
    bpe_round_trip,
)

EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'S",
        "'re",
        "'ll",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "\x00",
    ),
    *(
        "a",
        "aaaa",
        " the",
        "İ",
        "ΑΣ",
        "é",
        "\u0301",
        "1",
        "23",
        "½",
        "!",
        "...",
        "😀",
        "中文",
        "</w>",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_edge_case_token_ids_match_reference_across_batches(file, monkeypatch):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(8000)
    ]
    code_points = [*range(1, 0xD800), *range(0xE000, 0x20000)]
    texts += ["".join(map(chr, rng.choices(code_points, k=20))) for _ in range(3000)]
    texts += [None, "a" * 10_001, " " * 999, "".join(rng.choices("acgt", k=30_000))]
    texts += ["".join(texts[:8000]), ""]
    monkeypatch.setattr(bpe, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 500)
    encoded = Encoder(Tokenizer.load(file)).encode(pa.array(texts))
    assert encoded.to_lists().to_pylist() == reference_token_ids(file, texts)


def test_round_trip_digests_match_reference(spark, small_dir, tmp_path):
    rows = sample_rows(small_dir) + edge_case_rows()
    expected = Counter()
    for (doc_id, text), ids in zip(
        rows, reference_token_ids(BYTE_TOKENIZER, (t for _, t in rows))
    ):
        digests = (
            sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text or "")
        )
        expected[doc_id, len(ids), *digests] += 1
    assert (
        Counter(bpe_round_trip(spark, write_corpus(tmp_path, rows)).collect())
        == expected
    )


def test_column_encode_decode_round_trip(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_TOKENS", 5000)
    tokenizer = Tokenizer.load(BYTE_TOKENIZER)
    rows = [*edge_case_rows(), (8, "a<|endoftext|> b")]
    encoded = documents(spark, rows).withColumn("ids", tokenizer.encode("text"))
    assert encoded.select(tokenizer.decode("ids")).collect() == [
        (text or "",) for _, text in rows
    ]


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_invalid_utf8_is_encoded_as_replacement_characters(spark, file):
    # Synthetic test data with invalid UTF-8.
    raw_texts = [
        b"caf\xe9 au lait",
        b"cut off \xf0\x9f",
        b"\x98\x80",
        b"a \xed\xa0\x80 b",
        b"sound",
    ]
    df = make_df(spark, "data binary", zip(raw_texts)).selectExpr(
        "string(data) AS text"
    )
    encoded = df.select(Tokenizer.load(file).encode("text")).toArrow()[0].to_pylist()
    assert encoded == reference_token_ids(
        file, (text.decode(errors="replace") for text in raw_texts)
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50_256, 60_000], k=12) for _ in range(500)]
    df = make_df(spark, "ids array<int>", zip([*id_lists, None, [None, -1, 64]]))
    decoded = (
        df.select(Tokenizer.load(BYTE_TOKENIZER).decode("ids")).toArrow()[0].to_pylist()
    )
    reference = library_tokenizer(BYTE_TOKENIZER)
    assert decoded == [
        *reference.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="unsupported"):
        Tokenizer.load(str(tmp_path / "other.json"))
