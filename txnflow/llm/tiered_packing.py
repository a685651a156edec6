"""Sequence packing for training at multiple context lengths.

Attention cost is quadratic in window size, so short documents should not be trained in long
windows. Each document is routed to the smallest tier that fits it. Tiers are packed longest first,
and their gaps are filled from shorter tiers to avoid padding. The windows of each tier are then
assigned to step groups with equal token counts and similar attention cost.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from txnflow.llm.bpe import WORD_TOKENIZER, Tokenizer
from txnflow.llm.corpus import read_documents
from txnflow.llm.token_pools import POOL_TOKENS, Pieces, TokenPool, pack_pools

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
END_ID = 1

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_group": pa.int64(),
    }
)


def pack_in_tiers(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack the documents, each terminated by `end_id`, and return one row per piece.

    A piece is a slice of `length` tokens at `start` in a document of `doc_tokens` tokens. `ids`
    stores them as little-endian 32-bit integers. The piece is placed at `offset` in the window
    `sequence_id` of size `tier`. Every token belongs to exactly one piece, and every window except
    the last of a pool is full. A `step_group` contains windows of one tier totalling `step_tokens`
    tokens, except for a pool's remainder groups.

    Null or empty text produces only the end token. Duplicate rows are not removed, and a null
    `doc_id` is preserved. Other columns are ignored. Empty input produces no pieces.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive window sizes")
    pack_fn = partial(_pack_pool, tiers=sorted(set(tiers)), step_tokens=step_tokens)
    return pack_pools(docs, tokenizer, end_id, pack_fn, PIECE_SCHEMA, pool_tokens)


def checked_pieces(
    docs: DataFrame, tokenizer_file: str = WORD_TOKENIZER, end_id: int = END_ID
) -> DataFrame:
    """Pack with the default tiers and add an `ids_crc32` checksum for data loaders to verify."""
    pieces = pack_in_tiers(docs, Tokenizer.load(tokenizer_file), end_id)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in windows of up to 2,048 tokens."""
    return checked_pieces(read_documents(spark, data_dir)).drop("ids")


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Assign pieces to windows, yielding (piece, start in piece, length, window, offset, tier).

    The longest pending piece opens a window of its own tier, then the longest piece that fits is
    added until none does. The remaining gap is smaller than any pending piece, so it is filled with
    the suffix of the shortest. The prefix is requeued in whichever tier it now fits.
    """
    pending = _PendingPieces()
    for piece, length in enumerate(lengths):
        pending.add(piece, length)
    window = 0
    while pending.lengths:
        tier = tiers[bisect_left(tiers, pending.lengths[-1])]
        offset = 0
        while offset < tier and pending.lengths:
            piece, length = pending.pop_nearest(tier - offset)
            start = max(0, length - (tier - offset))
            if start:
                pending.add(piece, start)
            yield piece, start, length - start, window, offset, tier
            offset += length - start
        window += 1


def assign_step_groups(
    tiers: np.ndarray, costs: np.ndarray, step_tokens: int
) -> np.ndarray:
    """Assign each window to a step group, balancing cost across each tier's full groups.

    Windows are sorted by descending cost and distributed over the groups in snake order. The
    cheapest windows that are too few to fill a step form a final partial group.
    """
    groups = np.empty(len(tiers), np.int64)
    first_group = 0
    for tier in np.unique(tiers):
        windows = np.flatnonzero(tiers == tier)
        windows = windows[np.argsort(-costs[windows], kind="stable")]
        num_full, remainder = divmod(len(windows), max(1, step_tokens // tier))
        round_idx, slot = np.divmod(
            np.arange(len(windows) - remainder), max(1, num_full)
        )
        assignments = np.where(round_idx % 2, num_full - 1 - slot, slot)
        groups[windows] = first_group + np.append(
            assignments, np.full(remainder, num_full)
        )
        first_group += num_full + (remainder > 0)
    return groups


class _PendingPieces:
    """Unplaced pieces indexed by length, with the distinct `lengths` in ascending order."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[int]] = {}

    def add(self, piece: int, length: int) -> None:
        if length not in self._pieces:
            insort(self.lengths, length)
        self._pieces.setdefault(length, []).append(piece)

    def pop_nearest(self, free_space: int) -> tuple[int, int]:
        """Pop the longest piece that fits `free_space`, or else the shortest, with its length."""
        index = max(0, bisect_right(self.lengths, free_space) - 1)
        length = self.lengths[index]
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self.lengths[index]
        return piece, length


def _pack_pool(pool: TokenPool, tiers: Sequence[int], step_tokens: int) -> dict:
    chunks = pool.pieces(tiers[-1])
    placements = np.array(list(fill_windows(chunks.length.tolist(), tiers)))
    piece, start, length, window, offset, tier = placements.T.copy()
    pieces = Pieces(chunks.doc[piece], chunks.start[piece] + start, length)
    # Attention does not cross pieces, so a window's cost is the sum of its squared piece lengths.
    groups = assign_step_groups(
        tier[offset == 0], np.bincount(window, length**2), step_tokens
    )
    return {
        "doc_id": pool.doc_ids.take(pieces.doc),
        "start": pieces.start,
        "length": length,
        "ids": pool.ids_of(pieces).to_binary(),
        "doc_tokens": pool.ids.lengths[pieces.doc],
        "sequence_id": pool.first_sequence + window,
        "offset": offset,
        "tier": tier,
        "step_group": pool.first_sequence + groups[window],
    }
