"""Fingerprints from which the paragraphs that differ between two versions can be recovered.

A fingerprint is an invertible Bloom lookup table of a text's paragraph digests. It has the same
small size for any text, and two of them reveal a difference of up to about ten paragraphs without
either text. A larger difference is recovered from tables of twice the size, again and again.

A paragraph is a line with anything but white space, trimmed. Their order does not count, but a
repeated one counts each time. In an overlong line each sentence stands for a paragraph, or else one
edit would change all of a text that has lost its line breaks. A null text is an empty one. Nothing
is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from txnflow.llm.invertible_bloom import NUM_HASHES, PEELED_DTYPE, InvertibleBloomTables
from txnflow.llm.ragged import RaggedArray

DEFAULT_WIDTH = 8
MAX_PARAGRAPH_BYTES = 512

_SENTENCE_BOUNDARY = re.compile(rb" (?<=[.!?] )")
_DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>"
_COMPARISON_SCHEMA = f"struct<fingerprint string, {_DIFF_SCHEMA}, width int>"


def paragraph_digests(text: bytes) -> Iterator[int]:
    """The digest of each paragraph of a UTF-8 text, by which a recovered one can be found."""
    seen = Counter()
    for line in map(bytes.strip, text.split(b"\n")):
        parts = (
            _SENTENCE_BOUNDARY.split(line)
            if len(line) > MAX_PARAGRAPH_BYTES
            else [line]
        )
        for paragraph in filter(None, map(bytes.strip, parts)):
            # The count is not given as the seed, under which different short texts would collide.
            yield xxhash.xxh3_64_intdigest(b"%d %b" % (seen[paragraph], paragraph))
            seen[paragraph] += 1


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """The fingerprint of a whole text, in 64 characters for each unit of `width`."""

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            InvertibleBloomTables.of(_hash_paragraphs(texts), width).to_texts(),
            pa.string(),
        )

    return fingerprint(text)


def compare_fingerprints(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """From stored fingerprints alone: `likeness`, and the digests `removed` and `added`.

    Null if the difference is too large for the fingerprints. A null one stands for no text.
    """

    @arrow_udf(f"recovered boolean, {_DIFF_SCHEMA}")
    def compare(old: pa.Array, new: pa.Array) -> pa.Array:
        [empty] = InvertibleBloomTables.of(
            _hash_paragraphs(pa.array([""])), width
        ).to_texts()
        before, after = (
            InvertibleBloomTables.parse(x.fill_null(empty).to_pylist(), width)
            for x in (old, new)
        )
        recovered, peeled = (after - before).peel()
        return _to_struct_array(
            recovered=recovered, **_build_diff(peeled, before.sizes())
        )

    change = compare(old, new)
    return when(change["recovered"], change.dropFields("recovered"))


def compare_versions(
    text: Column | str, width: int = DEFAULT_WIDTH, **versions: Column | str
) -> Column:
    """A struct of the `fingerprint` of `text` and, under each version's name, how that differs.

    That is the version's own `fingerprint`, the digests `removed` from `text` and `added` to it,
    the `width` of the tables that revealed them, and `likeness`: the paragraphs of both texts as a
    share of those of either, 1 if neither has any.
    """
    fields = ", ".join(
        ["fingerprint string", *(f"`{name}` {_COMPARISON_SCHEMA}" for name in versions)]
    )

    @arrow_udf(fields)
    def compare(*texts: pa.Array) -> pa.Array:
        own, *others = map(_hash_paragraphs, texts)
        tables = InvertibleBloomTables.of(own, width)
        compared = {
            name: _compare_version(own, tables, other)
            for name, other in zip(versions, others)
        }
        return _to_struct_array(
            fingerprint=pa.array(tables.to_texts(), pa.string()), **compared
        )

    return compare(text, *versions.values())


def _compare_version(
    old: RaggedArray, old_tables: InvertibleBloomTables, new: RaggedArray
) -> pa.Array:
    width = old_tables.cells.shape[2]
    new_tables = InvertibleBloomTables.of(new, width)
    recovered, first = (new_tables - old_tables).peel()
    widths = np.full(len(old), width, np.int32)
    peeled = [first]
    while not recovered.all():
        width *= 2
        # A table with fewer cells than the texts differ in length is not worth building.
        rows = np.flatnonzero(
            ~recovered & (np.abs(new.lengths - old.lengths) < NUM_HASHES * width)
        )
        larger = InvertibleBloomTables.of(
            new.take(rows), width
        ) - InvertibleBloomTables.of(old.take(rows), width)
        recovered[rows], found = larger.peel()
        widths[rows], found["table"] = width, rows[found["table"]]
        peeled.append(found)
    return _to_struct_array(
        fingerprint=pa.array(new_tables.to_texts(), pa.string()),
        **_build_diff(np.concatenate(peeled, dtype=PEELED_DTYPE), old.lengths),
        width=widths,
    )


def _build_diff(peeled: np.ndarray, old_sizes: np.ndarray) -> dict:
    def listed(sign: int) -> RaggedArray:
        chosen = peeled[peeled["sign"] == sign]
        digests = chosen["digest"].astype(np.int64)
        order = np.lexsort((digests, chosen["table"]))
        counts = np.bincount(chosen["table"], minlength=len(old_sizes))
        return RaggedArray.of_lengths(digests[order], counts)

    removed, added = listed(-1), listed(1)
    both = old_sizes - removed.lengths
    either = old_sizes + added.lengths
    likeness = np.divide(both, either, out=np.ones(len(both)), where=either > 0)
    return {
        "likeness": likeness,
        "removed": removed.to_lists(),
        "added": added.to_lists(),
    }


def _hash_paragraphs(texts: pa.Array) -> RaggedArray:
    data = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # A digest that a table held twice could not be peeled at any size.
    digests = pa.array(
        [set(paragraph_digests(text)) for text in data], pa.list_(pa.uint64())
    )
    return RaggedArray.of_lists(digests, null=0)


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
