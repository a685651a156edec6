"""Pairwise comparison within LSH buckets, run inside a task without materializing pairs as rows.

Large buckets are split into blocks. A tile compares one block with itself or with another, which
bounds its size. A pair may share a family and several bands, and is assigned to the first match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnflow.llm.minhash import SimilarityConfig
from txnflow.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from txnflow.llm.shingles import build_shingle_sets

TILE_KEYS = ("band", "bucket", "low_block", "high_block")
FAMILY_BAND = -1

_PAIRS_PER_BATCH = 1 << 17
_MATRIX_COLUMNS = 2048
# Above this many pairs per set, one matrix product is cheaper than pairwise intersections.
_DENSE_PAIRS_PER_SET = 4


@dataclass(frozen=True)
class TileBatch:
    """A batch of tiles. Members are sorted by `block` within each tile and indexed batch-wide."""

    keys: pa.RecordBatch
    members: pa.StructArray
    tile_of: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TileBatch:
        members = batch.column("members")
        tile_of = np.repeat(
            np.arange(batch.num_rows), members.value_lengths().to_numpy()
        )
        return cls(batch.select(TILE_KEYS), members.flatten(), tile_of)

    def candidates(self, similarity: SimilarityConfig) -> Iterator[np.ndarray]:
        """Yield batches of member pairs that are assigned to their tile and pass pruning."""
        signatures = self.members.field("signature").flatten().to_numpy()
        signatures = signatures.reshape(-1, similarity.bands)
        tile_band = self._per_member("band")
        family = self.members.field("family").to_numpy()
        for pairs in self._pairs():
            for band in range(
                FAMILY_BAND, tile_band[pairs[0]].max(initial=FAMILY_BAND)
            ):
                left, right = (family if band == FAMILY_BAND else signatures[:, band])[
                    pairs
                ]
                pairs = pairs[:, (left != right) | (tile_band[pairs[0]] <= band)]
            yield similarity.survivors(signatures, pairs)

    def _pairs(self) -> Iterator[np.ndarray]:
        block = self.members.field("block").to_numpy()
        num_tiles = self.keys.num_rows
        is_low, is_high = (
            block == self._per_member(key) for key in ("low_block", "high_block")
        )
        member = np.arange(len(block))
        end = lengths_to_offsets(np.bincount(self.tile_of, minlength=num_tiles))[1:][
            self.tile_of
        ]
        first_high = (
            end - np.bincount(self.tile_of[is_high], minlength=num_tiles)[self.tile_of]
        )
        start = np.maximum(first_high, member + 1)
        pair_counts = (end - start) * is_low
        for rows in iter_batch_slices(pair_counts, _PAIRS_PER_BATCH):
            counts = pair_counts[rows]
            yield np.stack(
                [np.repeat(member[rows], counts), concat_ranges(start[rows], counts)]
            )

    def _per_member(self, key: str) -> np.ndarray:
        return self.keys.column(key).to_numpy()[self.tile_of]


def screen(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that appear in a candidate pair, using signatures only."""
    for tiles in map(TileBatch.of, batches):
        is_candidate = np.zeros(len(tiles.members), bool)
        for pairs in tiles.candidates(similarity):
            is_candidate[pairs] = True
        rows = tiles.keys.take(tiles.tile_of[is_candidate])
        members = tiles.members.filter(is_candidate)
        for name in ("block", "node"):
            rows = rows.append_column(name, members.field(name))
        yield rows


def verify(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by the exact Jaccard similarity of their texts' shingles.

    Yields each matched member with its number of matching documents (`links`) and its `root`.
    Connected members of a tile share a root, so one row per member captures the components.
    """
    for tiles in map(TileBatch.of, batches):
        sets = build_shingle_sets(tiles.members.field("text"), similarity.shingle_words)
        nodes, copies = (
            tiles.members.field(name).to_numpy() for name in ("node", "copies")
        )
        links = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for pairs in tiles.candidates(similarity):
            tile_starts = np.flatnonzero(np.diff(tiles.tile_of[pairs[0]])) + 1
            overlap = np.concatenate(
                [
                    compute_intersection_sizes(sets, p)
                    for p in np.split(pairs, tile_starts, 1)
                ]
            )
            pairs = pairs[
                :,
                overlap / (sets.lengths[pairs].sum(0) - overlap)
                >= similarity.threshold,
            ]
            np.add.at(links, pairs.ravel(), copies[pairs[::-1]].ravel())
            roots = _union_components(roots, pairs)
        is_linked = links > 0
        yield pa.record_batch(
            {
                "node": nodes[is_linked],
                "root": nodes[roots[is_linked]],
                "links": links[is_linked],
            }
        )


def compute_intersection_sizes(sets: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Return the exact intersection size of each pair of sets."""
    rows, inverse = np.unique(pairs, return_inverse=True)
    if pairs.shape[1] <= _DENSE_PAIRS_PER_SET * len(rows):
        sizes = (
            np.intersect1d(sets[a], sets[b], assume_unique=True).size
            for a, b in pairs.T
        )
        return np.fromiter(sizes, np.int64)

    members = sets.take(rows)
    _, value_idx, counts = np.unique(
        members.values, return_inverse=True, return_counts=True
    )
    shared = counts[value_idx] > 1
    row = members.row_of_values()[shared]
    column = (np.cumsum(counts > 1) - 1)[value_idx[shared]]
    left = slice(inverse[0].min(), inverse[0].max() + 1)
    overlap = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, column.max(initial=-1) + 1, _MATRIX_COLUMNS):
        in_chunk = (column >= start) & (column < start + _MATRIX_COLUMNS)
        matrix = np.zeros((len(rows), column[in_chunk].max() + 1 - start), np.float32)
        matrix[row[in_chunk], column[in_chunk] - start] = 1
        overlap += (matrix[left] @ matrix.T)[
            inverse[0] - left.start, inverse[1]
        ].astype(np.int64)
    return overlap


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge each pair's components under their smallest member and return the updated `roots`."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(0), roots[pairs].min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
