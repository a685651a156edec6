"""Pools of tokenized documents, each buffered and packed in memory by a single task.

A pool of a few million tokens holds thousands of documents of varying lengths, enough to fill
nearly every window. Packing therefore needs no shuffle, and the pool size determines memory use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from txnflow.llm.bpe import Encoder, Tokenizer
from txnflow.llm.corpus import configure_for_text
from txnflow.llm.ragged import RaggedArray, concat_ranges, concat_ragged

POOL_TOKENS = 1 << 22

# Each task assigns sequence ids from its own range, so tasks need no coordination.
SEQUENCES_PER_TASK = 1 << 32


@dataclass(frozen=True)
class TokenPool:
    """Documents and their token ids, end token included. Sequence ids start at `first_sequence`."""

    doc_ids: pa.Array
    ids: RaggedArray
    first_sequence: int

    def pieces(self, max_tokens: int) -> Pieces:
        """Split each document into pieces of at most `max_tokens` tokens."""
        lengths = self.ids.lengths
        counts = -(-lengths // max_tokens)
        doc = np.repeat(np.arange(len(lengths)), counts)
        start = concat_ranges(0, counts) * max_tokens
        return Pieces(doc, start, np.minimum(lengths[doc] - start, max_tokens))

    def ids_of(self, pieces: Pieces) -> RaggedArray:
        spans = zip(pieces.doc, pieces.start, pieces.start + pieces.length)
        ids = np.concatenate([self.ids[doc][start:end] for doc, start, end in spans])
        return RaggedArray.of_lengths(ids, pieces.length)


@dataclass(frozen=True)
class Pieces:
    """Slices of a pool's documents: `length` tokens at offset `start` in row `doc`."""

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, indices: np.ndarray) -> Pieces:
        return Pieces(self.doc[indices], self.start[indices], self.length[indices])


def pack_pools(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    pack_fn: Callable[[TokenPool], dict[str, pa.Array | np.ndarray]],
    schema: pa.Schema,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize `docs`, apply `pack_fn` to each pool and return the resulting columns.

    `pack_fn` must return rows in ascending `sequence_id` order. A sequence never spans tasks, so a
    retried task replaces whole sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for doc_ids, ids in _iter_pools(
            batches, Encoder(tokenizer), end_id, pool_tokens
        ):
            columns = pack_fn(TokenPool(doc_ids, ids, first_sequence))
            first_sequence = int(columns["sequence_id"][-1]) + 1
            yield pa.record_batch(columns).select(schema.names).cast(schema)

    configure_for_text(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(pack_partition, from_arrow_schema(schema))


def _iter_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    doc_ids, parts, num_tokens = [], [], 0
    for batch in batches:
        ids = encoder.encode(batch.column(1))
        doc_ids.append(batch.column(0))
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        parts.append(RaggedArray.of_lengths(terminated_ids, ids.lengths + 1))
        num_tokens += len(parts[-1].values)
        if num_tokens >= pool_tokens:
            pool = pa.concat_arrays(doc_ids), concat_ragged(parts)
            doc_ids, parts, num_tokens = [], [], 0
            yield pool
    if num_tokens:
        yield pa.concat_arrays(doc_ids), concat_ragged(parts)
