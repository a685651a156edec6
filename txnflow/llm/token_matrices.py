"""Best-fit-decreasing packing of token ids into fixed-width binary rows for training.

A document is split only if it is longer than a row, so the model sees all others intact. See
Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnflow.llm.bpe import BYTE_TOKENIZER, Tokenizer
from txnflow.llm.corpus import read_documents
from txnflow.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from txnflow.llm.token_pools import POOL_TOKENS, TokenPool, pack_pools
from txnflow.session import new_scratch_path
from txnflow.sources.files import LARGE_ROW_OPTIONS

ROW_TOKENS = 2048
END_TOKEN = "<|endoftext|>"

ROW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int32(),
        "row_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
)


def pack_matrices(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    row_tokens: int = ROW_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack the documents, each terminated by `end_id`, and return one row per training sequence.

    `input_ids` and `position_ids` each hold `row_tokens` little-endian unsigned integers, 16-bit
    where sufficient and 32-bit otherwise. Positions restart at 0 in every segment. Segment i spans
    `cu_seqlens[i]` to `cu_seqlens[i + 1]` and starts at token offset `doc_starts[i]` of document
    `doc_ids[i]`. After `n_tokens`, the row is padded with `end_id` at position 0.

    Null or empty text produces only the end token. Duplicate rows are not removed, and a null
    `doc_id` is preserved. Other columns are ignored. Empty input produces no rows.
    """
    if row_tokens < 1:
        raise ValueError("row_tokens must be positive")
    id_type = _unsigned_dtype(max(tokenizer.size, end_id + 1))
    pack_fn = partial(_pack_pool, row_tokens=row_tokens, pad_id=end_id, id_type=id_type)
    return pack_pools(docs, tokenizer, end_id, pack_fn, ROW_SCHEMA, pool_tokens)


def write_matrices(df: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and read them back. Files appear atomically."""
    df.write.options(**LARGE_ROW_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_matrix(batch: pa.RecordBatch, column: str = "input_ids") -> np.ndarray:
    """Return `input_ids` or `position_ids` of a non-empty batch as a matrix for a data loader."""
    data = RaggedArray.of_bytes(batch.column(column)).values
    shape = batch.num_rows, batch.column("row_tokens")[0].as_py()
    return data.view(f"<u{len(data) // (shape[0] * shape[1])}").reshape(shape)


def token_matrices(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Pack all documents into 2,048-token rows, write them to shared storage and read them back."""
    tokenizer = Tokenizer.load(tokenizer_file)
    docs = read_documents(spark, data_dir)
    packed_df = pack_matrices(docs, tokenizer, tokenizer.special_ids[END_TOKEN])
    return write_matrices(packed_df, new_scratch_path(spark, "token-matrices"))


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the fullest bin that fits it, or else to a new bin."""
    open_bins = _BinCapacityTree(capacity)
    assignments = []
    num_bins = 0
    for length in lengths:
        bin_id, free_space = open_bins.pop_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        assignments.append(bin_id)
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return assignments


class _BinCapacityTree:
    """A segment tree of bins keyed by free space. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (bin id, free space), or None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _pack_pool(pool: TokenPool, row_tokens: int, pad_id: int, id_type: str) -> dict:
    pieces = pool.pieces(row_tokens)
    pieces = pieces.take(np.argsort(-pieces.length, kind="stable"))
    rows = np.array(pack_best_fit(pieces.length.tolist(), row_tokens))
    pieces = pieces.take(np.argsort(rows, kind="stable"))
    rows = np.sort(rows)

    segment_counts = np.bincount(rows)
    first_pieces = lengths_to_offsets(segment_counts)
    offsets = lengths_to_offsets(pieces.length)
    row_starts = offsets[first_pieces]
    cu_seqlens = offsets[
        concat_ranges(first_pieces[:-1], segment_counts + 1)
    ] - row_starts[:-1].repeat(segment_counts + 1)

    ids = np.full((len(segment_counts), row_tokens), pad_id, id_type)
    position_range = np.arange(row_tokens, dtype=_unsigned_dtype(row_tokens))
    positions = np.zeros(ids.shape, position_range.dtype)
    placements = zip(
        rows, offsets[:-1] - row_starts[rows], pieces.doc, pieces.start, pieces.length
    )
    for row, offset, doc, start, length in placements:
        ids[row, offset : offset + length] = pool.ids[doc][start : start + length]
        positions[row, offset : offset + length] = position_range[:length]

    row_offsets = np.arange(len(segment_counts) + 1) * row_tokens
    return {
        "sequence_id": pool.first_sequence + np.arange(len(segment_counts)),
        "n_tokens": np.diff(row_starts),
        "row_tokens": np.diff(row_offsets),
        "input_ids": RaggedArray(ids.ravel(), row_offsets).to_binary(),
        "position_ids": RaggedArray(positions.ravel(), row_offsets).to_binary(),
        "cu_seqlens": RaggedArray.of_lengths(cu_seqlens, segment_counts + 1).to_lists(),
        "doc_ids": pa.ListArray.from_arrays(
            first_pieces, pool.doc_ids.take(pieces.doc)
        ),
        "doc_starts": RaggedArray(pieces.start, first_pieces).to_lists(),
    }


def _unsigned_dtype(num_values: int) -> str:
    return "<u2" if num_values <= 1 << 16 else "<u4"
