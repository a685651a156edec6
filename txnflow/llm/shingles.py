"""64-bit hashing of words and shingles (word n-grams) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from txnflow.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    concat_ragged,
)
from txnflow.llm.text_batches import map_text_chunks

BATCH_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(rows: RaggedArray) -> np.ndarray:
    """Hash each row of bytes."""
    return _hash_byte_ranges(rows.values, rows.offsets[:-1], rows.lengths)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words. Null texts produce empty rows."""
    return map_text_chunks(texts, BATCH_BYTES, _hash_words_batch)


def _hash_words_batch(texts: pa.Array) -> RaggedArray:
    data = RaggedArray.of_bytes(texts)
    in_word = np.zeros(len(data.values) + 2, bool)
    in_word[1:-1] = (data.values != 0x20) & (data.values - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = in_word[1:] & in_word[:-1]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    hashes = _hash_byte_ranges(data.values, starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, data.offsets))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of `width` consecutive words. A shorter non-empty row yields one hash."""
    # Zero-pad between rows so that no shingle crosses a row boundary.
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset - width]
    counts = np.maximum(words.lengths - (width - 1), words.lengths > 0)
    return RaggedArray.of_lengths(mix64(hashes[concat_ranges(starts, counts)]), counts)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes (see `hash_shingles`) in ascending order."""
    shingle_sets = [
        RaggedArray.of_lengths(np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for batch in iter_batch_slices(RaggedArray.of_bytes(texts).lengths, BATCH_BYTES):
        shingles = hash_shingles(hash_words(texts[batch]), width).sorted()
        shingle_sets.append(shingles.where(shingles.changes()))
    return concat_ragged(shingle_sets)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each range's 8-byte blocks, each salted with the remaining byte count."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) // 8
    remaining = np.repeat(lengths, block_counts) - 8 * concat_ranges(0, block_counts)
    blocks = uint64_view[np.repeat(starts + lengths, block_counts) - remaining]
    blocks <<= (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix64(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])
