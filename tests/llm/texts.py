"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

SYLLABLES = "ka ren to mil sa dor e lin pu vas ö the ni gor".split()
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a", "is"]

# Column names that collide with the operators' output and internal columns.
CLASHING_NAMES = "score kept N_WORDS quality digest row_key node size rank".split()
CLASHING_NAMES += "secrets known carried_0 carried_1 ids count first a.b`c".split()

Rows = list[tuple[int | None, str | None]]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate twelve-word sentences, one per line."""
    tokens = words(seed, num_words)
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_low_quality_text(seed: int) -> str:
    """Generate one of four kinds of text that a quality filter should reject."""
    tokens = words(seed, 100 + seed % 80)
    return [
        " ".join(f"{word}{'#$%&'[i % 4] * 3}" for i, word in enumerate(tokens)),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 4),
        " ".join(word for word in tokens[:8] for _ in range(15)),
    ][seed % 4]


def edge_case_rows() -> Rows:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (None, make_prose(1)),
        (None, None),
        *[(4, make_prose(2))] * 3,
        (5, make_prose(3)),
        (5, make_prose(4)),
        (-6, "😀 中文 İ é \x00 one"),
        (2**62, make_prose(5, 60_000)),
        (7, "x" * 100_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and an extra column for each of `CLASHING_NAMES`."""
    extra_columns = (lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    return make_df(spark, "doc_id bigint, text string", rows).select(
        "*", *extra_columns
    )


def write_corpus(output_dir: Path, rows: Rows, labels: Iterable[tuple] = ()) -> str:
    """Write the `documents` and `labels` tables as Parquet and return their directory."""
    columns = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    columns |= dict.fromkeys(["lang", "source", *CLASHING_NAMES], pa.string())
    records = [
        {"doc_id": i, "text": t, "n_chars": None if t is None else len(t)}
        for i, t in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(columns)),
        output_dir / "documents.parquet",
    )
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    label_records = [dict(zip(label_schema.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, label_schema), output_dir / "labels.parquet"
    )
    return str(output_dir)


def sample_rows(data_dir: str) -> Rows:
    """Load the sample documents, offsetting their IDs to avoid collisions with `edge_case_rows`."""
    records = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(1000 + row["doc_id"], row["text"]) for row in records]


@cache
def library_tokenizer(file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(file: str, texts: Iterable[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in library_tokenizer(file).encode_batch(texts, add_special_tokens=False)
    ]
