"""Process texts in batches of bounded byte size, splitting oversized texts into chunks."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from txnflow.llm.ragged import RaggedArray, iter_batch_slices, concat_ragged

# A single space or newline between an alphanumeric or full stop and another alphanumeric.
# Splitting here never breaks a word, a character run or a combining sequence.
_WORD_BOUNDARY = re.compile(rb"(?<=[0-9A-Za-z.])[ \n](?=[0-9A-Za-z])")


def map_text_chunks(
    texts: pa.Array, batch_bytes: int, func: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Apply `func` to chunks of `texts` and return one row per text. Null is treated as empty.

    `func` receives about `batch_bytes` bytes per call. Longer texts are split at word boundaries.
    """
    data = RaggedArray.of_bytes(texts)
    split_offsets = []
    for row in np.flatnonzero(data.lengths > batch_bytes):
        start, end = data.offsets[row : row + 2]
        while boundary := _WORD_BOUNDARY.search(data.values, start + batch_bytes, end):
            split_offsets.append(start := boundary.start())
    split_offsets = np.array(split_offsets, np.int64)
    chunks = RaggedArray(data.values, np.sort(np.append(data.offsets, split_offsets)))
    chunk_texts = chunks.to_binary().view(pa.large_string())
    results = [
        func(chunk_texts[batch])
        for batch in iter_batch_slices(chunks.lengths, batch_bytes)
    ]
    first_chunk_indices = np.arange(len(data) + 1) + np.searchsorted(
        split_offsets, data.offsets
    )
    return concat_ragged(results or [func(chunk_texts)]).joined(first_chunk_indices)
