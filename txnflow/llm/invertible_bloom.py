"""Vectorized batches of invertible Bloom lookup tables (IBLTs) over 64-bit digests.

Each digest is inserted into one cell in each of three subtables. Subtracting two tables cancels
their common digests, however many there are. If the difference is small relative to the table, it
can be decoded by peeling: read a digest from a pure cell (one holding a single digest), then remove
it from its other cells to expose more pure cells. See Eppstein, Goodrich, Uyeda and Varghese,
"What's the Difference?" (SIGCOMM 2011).
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from txnflow.llm.ragged import RaggedArray
from txnflow.llm.shingles import GOLDEN_GAMMA, mix64

NUM_HASHES = 3

# Sums wrap on overflow, so subtraction is valid for any table contents.
CELL_DTYPE = np.dtype([("count", "<i4"), ("check", "<u4"), ("digest", "<u8")])

# A digest peeled from a table. The sign is +1 if it was added and -1 if it was subtracted.
PEELED_DTYPE = np.dtype(
    [("table", np.int64), ("digest", np.uint64), ("sign", np.int32)]
)


@dataclass(frozen=True)
class InvertibleBloomTables:
    """A batch of IBLTs, with `cells` indexed by (table, subtable, bucket)."""

    cells: np.ndarray

    @classmethod
    def of(cls, digest_sets: RaggedArray, width: int) -> InvertibleBloomTables:
        """Build one table per set of distinct digests, with `width` cells per subtable."""
        tables = cls(np.zeros((len(digest_sets), NUM_HASHES, width), CELL_DTYPE))
        tables._add(
            digest_sets.row_of_values(),
            digest_sets.values,
            np.ones(len(digest_sets.values), np.int32),
        )
        return tables

    @classmethod
    def parse(cls, texts: Sequence[str], width: int) -> InvertibleBloomTables:
        buffers = [base64.b64decode(text) for text in texts]
        if any(
            len(buffer) != NUM_HASHES * width * CELL_DTYPE.itemsize
            for buffer in buffers
        ):
            raise ValueError(f"not a table of width {width}")
        return cls(
            np.frombuffer(b"".join(buffers), CELL_DTYPE).reshape(-1, NUM_HASHES, width)
        )

    def to_texts(self) -> list[str]:
        return [base64.b64encode(table.tobytes()).decode() for table in self.cells]

    def sizes(self) -> np.ndarray:
        """Return the number of digests in each table."""
        return self.cells["count"][:, 0].sum(1)

    def __sub__(self, other: InvertibleBloomTables) -> InvertibleBloomTables:
        cells = self.cells.copy()
        for field in CELL_DTYPE.names:
            cells[field] -= other.cells[field]
        return InvertibleBloomTables(cells)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fully decoded tables and their entries as `PEELED_DTYPE` records."""
        residual = InvertibleBloomTables(self.cells.copy())
        peeled = [np.empty(0, PEELED_DTYPE)]
        cells = residual.cells.reshape(-1)
        changed = np.arange(len(cells))
        while len(changed):
            candidates = changed[np.abs(cells["count"][changed]) == 1]
            entries = np.empty(len(candidates), PEELED_DTYPE)
            entries["table"], entries["sign"] = (
                candidates // self.cells[0].size,
                cells["count"][candidates],
            )
            entries["digest"] = cells["digest"][candidates] * entries["sign"].astype(
                np.uint64
            )
            is_pure = cells["check"][candidates] == _checksum(
                entries["digest"]
            ) * entries["sign"].astype(np.uint32)
            peeled.append(entries := _deduplicate(entries[is_pure]))
            changed = residual._add(
                entries["table"], entries["digest"], -entries["sign"]
            )

        is_decoded = ~residual.cells.view(np.uint64).any((1, 2))
        peeled = np.concatenate(peeled)
        return is_decoded, peeled[is_decoded[peeled["table"]]]

    def _add(
        self, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
    ) -> np.ndarray:
        """Add or subtract each digest in its table and return the flat indices of updated cells."""
        cells = self.cells.reshape(-1)
        width = self.cells.shape[2]
        subtables = np.arange(NUM_HASHES)[:, None]
        buckets = mix64(
            digests + (subtables + 1).astype(np.uint64) * GOLDEN_GAMMA
        ) % np.uint64(width)
        cell_indices = (
            (table_ids * NUM_HASHES + subtables) * width + buckets.astype(np.int64)
        ).ravel()
        checksums = _checksum(digests) * signs.astype(np.uint32)
        for field, deltas in zip(
            CELL_DTYPE.names, (signs, checksums, digests * signs.astype(np.uint64))
        ):
            np.add.at(cells[field], cell_indices, np.tile(deltas, NUM_HASHES))
        return cell_indices


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _deduplicate(entries: np.ndarray) -> np.ndarray:
    entries = entries[np.lexsort((entries["digest"], entries["table"]))]
    return np.delete(entries, np.flatnonzero(entries[1:] == entries[:-1]))
