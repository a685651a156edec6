"""Column expressions for text spans: structs with `start` and `end` offsets in code points."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from txnflow.functions.expressions import let
from txnflow.llm.arrays import index_range, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_all(text: Column, pattern: str) -> Column:
    """Return a span for each leftmost non-overlapping match, with the matched text in `match`.

    `pattern` must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(segment_lengths, operator.add),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        # Most texts have no match, so skip the second regex scan for them.
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` in `text` with `mask`, merging overlapping and adjacent spans.

    `spans` must be sorted by start.
    """

    def join_gaps(utf32: Column, max_ends: Column) -> Column:
        def gap_start(i: Column) -> Column:
            return coalesce(get(max_ends, i - 1), lit(0))

        def gap_end(i: Column) -> Column:
            return coalesce(get(spans, i)["start"], shiftright(length(utf32), 2))

        def extract_gap(i: Column) -> Column:
            gap_bytes = substring(
                utf32, 4 * gap_start(i) + 1, 4 * (gap_end(i) - gap_start(i))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        gap_indices = F.filter(
            index_range(size(spans) + 1),
            lambda i: (i == 0) | (i == size(spans)) | (gap_start(i) < gap_end(i)),
        )
        return array_join(transform(gap_indices, extract_gap), mask)

    # UTF-32 is fixed-width, so taking a substring does not require scanning the preceding text.
    utf32 = encode(text, "UTF-32")
    max_ends = prefix_scan(spans["end"], greatest)
    masked = let(
        utf32, lambda utf32: let(max_ends, lambda max_ends: join_gaps(utf32, max_ends))
    )
    return when(size(spans) > 0, masked).otherwise(text)
