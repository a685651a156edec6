"""Batch extraction of language-agnostic numeric text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnflow.llm.ragged import RaggedArray, iter_batch_slices
from txnflow.llm.shingles import BATCH_BYTES, hash_rows, hash_words, hash_shingles

# Byte classes whose relative frequencies are used as features.
BYTE_KINDS = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "blanks": b" \t\r",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]=_~^@/\\+",
    "beyond_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *BYTE_KINDS,
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute a row of `FEATURES` over each full text. Null and empty texts produce all zeros."""
    texts = texts.fill_null("")
    batches = iter_batch_slices(RaggedArray.of_bytes(texts).lengths, BATCH_BYTES)
    features = [
        np.empty((0, len(FEATURES))),
        *(_extract_batch_features(texts[batch]) for batch in batches),
    ]
    return np.concatenate(features).astype(np.float32)


def _extract_batch_features(texts: pa.Array) -> np.ndarray:
    data = RaggedArray.of_bytes(texts)
    words = hash_words(texts)
    byte_counts = np.array(
        [np.bincount(data[i], minlength=256) for i in range(len(data))]
    )

    line_lists = pc.split_pattern(texts, "\n")
    line_bytes = RaggedArray.of_bytes(line_lists.flatten())
    lines = RaggedArray.of_lengths(
        hash_rows(line_bytes), line_lists.value_lengths().to_numpy()
    )
    lines = lines.where(line_bytes.lengths > 0)

    return np.column_stack(
        [
            *(
                _safe_ratio(byte_counts[:, [*kind]].sum(1), data.lengths)
                for kind in BYTE_KINDS.values()
            ),
            np.log1p(words.lengths),
            _safe_ratio(data.lengths, words.lengths),
            _safe_ratio(words.lengths, lines.lengths),
            _adjacent_repeat_ratio(words.sorted()),
            _adjacent_repeat_ratio(words),
            _adjacent_repeat_ratio(hash_shingles(words, 3).sorted()),
            _adjacent_repeat_ratio(lines.sorted()),
        ]
    )


def _adjacent_repeat_ratio(rows: RaggedArray) -> np.ndarray:
    """Return the fraction of each row's values that equal the previous value."""
    return _safe_ratio(rows.where(~rows.changes()).lengths, rows.lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
