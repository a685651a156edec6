"""Detect record boundaries in CSV files whose splits are read in parallel.

A line starts either at a record boundary or inside a quoted field, depending on all preceding
lines. The final quote state of each line and split is therefore computed for both initial states.
Composing the splits' state transitions in order then gives each split's actual initial state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    repeat,
    replace,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

# The contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Only a leading quote opens a quoted field. Other quotes, as in `a 5" disk`, are literal.
_COMPLETE_FIELDS_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+'
UNCLOSED_QUOTE_PATTERN = rf'\A{_COMPLETE_FIELDS_PATTERN}"{_QUOTED_TEXT_PATTERN}\z'
FIELD_PATTERN = rf'(?:"({_QUOTED_TEXT_PATTERN})")?+([^,]*+),'

_BLANK = 1
_QUOTED_IF_PLAIN = 2
_QUOTED_IF_QUOTED = 4
_LINE_POSITION_SCHEMA = (
    "struct<line_no: bigint, records: bigint, continues: boolean, goes_on: boolean>"
)


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add `blank` and each line's position for both initial split states, `plain` and `quoted`.

    A position contains `line_no` (within the split), `records` (running count of records started
    in the split), `continues` (the line continues a record) and `goes_on` (the record extends to
    the next line). Only a split hash and bit flags are sent to Python for each line.
    """
    line = col("line")
    quote_flags = _QUOTED_IF_PLAIN * line.rlike(UNCLOSED_QUOTE_PATTERN).cast("int") + (
        _QUOTED_IF_QUOTED
        * concat(lit('"'), line).rlike(UNCLOSED_QUOTE_PATTERN).cast("int")
    )
    is_blank = line.isin("", "\r")
    flags = when(line.contains('"'), quote_flags).otherwise(
        _QUOTED_IF_QUOTED + is_blank.cast("int")
    )

    # Tasks already read a split's lines in order. A window would add a needless shuffle and sort.
    @arrow_udf(f"plain {_LINE_POSITION_SCHEMA}, quoted {_LINE_POSITION_SCHEMA}")
    def compute_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counter = _LineCounter()
        return (
            counter.places(split_ids.to_numpy(), bits.to_numpy())
            for split_ids, bits in batches
        )

    # Positions depend on preceding lines, so mark the UDF nondeterministic to block filter pushdown.
    positions = compute_positions.asNondeterministic()(xxhash64("file", "split"), flags)
    return lines_df.select(
        "*", is_blank.alias("blank"), positions.alias("places")
    ).select(*lines_df.columns, "blank", "places.*")


def summarize_splits(positions_df: DataFrame) -> DataFrame:
    """Return one row per split with `opens_quoted`, `records_before` and `joined_lines`.

    Each row also has the file-level columns `first_line` (set only if it is a complete record),
    `file_records` (record count including the header) and `unclosed` (the last record has an
    unclosed quote).
    """
    running_window = "(PARTITION BY file ORDER BY split)"
    file_window = "(PARTITION BY file)"

    def summarize_for_state(initial_state: str) -> Column:
        return expr(f"""struct(
            max_by({initial_state}.goes_on, {initial_state}.line_no) AS ends_quoted,
            max({initial_state}.records) AS records,
            count_if({initial_state}.continues) AS joined_lines) AS {initial_state}""")

    is_complete_first_record = (
        "plain.records = 1 AND NOT (blank OR plain.continues OR plain.goes_on)"
    )
    # A split either resets the quote state to a fixed value, preserves it, or toggles it.
    reset_state = (
        "if(plain.ends_quoted = quoted.ends_quoted, plain.ends_quoted <> swapped, NULL)"
    )
    return (
        positions_df.groupBy("file", "split")
        .agg(
            summarize_for_state("plain"),
            summarize_for_state("quoted"),
            expr(
                f"collect_list(if({is_complete_first_record}, line, NULL)) AS first_lines"
            ),
        )
        .selectExpr(
            "*",
            f"count_if(plain.ends_quoted > quoted.ends_quoted) OVER {running_window} % 2 = 1 AS swapped",
        )
        .selectExpr(
            "*",
            f"(last({reset_state}, true) OVER {running_window} IS TRUE) <> swapped AS ends_quoted",
        )
        .selectExpr(
            "*", f"lag(ends_quoted, 1, false) OVER {running_window} AS opens_quoted"
        )
        .selectExpr("*", "if(opens_quoted, quoted, plain) AS real")
        .selectExpr(
            "file",
            "split",
            "opens_quoted",
            "real.joined_lines",
            f"sum(real.records) OVER {running_window} - real.records AS records_before",
            f"sum(real.records) OVER {file_window} AS file_records",
            f"max_by(ends_quoted, split) OVER {file_window} AS unclosed",
            f"get(min_by(first_lines, if(real.records > 0, split, NULL)) OVER {file_window}, 0)"
            " AS first_line",
        )
    )


def parse_fields(record: Column) -> Column:
    """Parse a complete CSV record into an array of fields."""
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    terminated = concat(text, lit(","))
    quote = lit('"')
    quoted_parts, suffixes = (
        regexp_extract_all(terminated, lit(FIELD_PATTERN), i) for i in (1, 2)
    )
    quoted_parts = transform(
        quoted_parts, lambda part: replace(part, repeat(quote, 2), quote)
    )
    fields = zip_with(quoted_parts, suffixes, lambda part, suffix: concat(part, suffix))
    return when(record.contains('"'), fields).otherwise(split(text, ","))


class _LineCounter:
    """Tracks line counts, record counts and quote state across a task's Arrow batches."""

    def __init__(self) -> None:
        self._split = None
        self._reached = Counter()

    def places(self, split_ids: np.ndarray, flags: np.ndarray) -> pa.Array:
        starts_split = np.append(
            split_ids[0] != self._split, split_ids[1:] != split_ids[:-1]
        )
        self._split = split_ids[-1]
        line_no = self._count("lines", np.ones_like(starts_split), starts_split)
        positions = {}
        for state in ("plain", "quoted"):
            starts_quoted, ends_quoted = self._states(state, flags, starts_split)
            records = self._count(
                f"records_{state}", ~starts_quoted & (flags & _BLANK == 0), starts_split
            )
            position = dict(
                line_no=line_no,
                records=records,
                continues=starts_quoted,
                goes_on=ends_quoted,
            )
            positions[state] = pa.record_batch(position).to_struct_array()
        return pa.record_batch(positions).to_struct_array()

    def _count(
        self, name: str, increments: np.ndarray, starts_split: np.ndarray
    ) -> np.ndarray:
        totals = np.cumsum(increments) + self._reached[name]
        totals -= np.maximum.accumulate(np.where(starts_split, totals - increments, 0))
        self._reached[name] = totals[-1]
        return totals

    def _states(
        self, state: str, flags: np.ndarray, starts_split: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return whether each line starts and ends inside quotes if its split starts in `state`."""
        end_if_plain = flags & _QUOTED_IF_PLAIN > 0
        end_if_quoted = flags & _QUOTED_IF_QUOTED > 0
        start_known = np.append(True, starts_split[1:])
        known_quoted = start_known & np.where(
            starts_split, state == "quoted", bool(self._reached[state])
        )
        # After the last line with a known end state, only the parity of the toggles matters.
        anchor_idx = np.maximum.accumulate(
            np.arange(len(flags)) * (start_known | (end_if_plain == end_if_quoted))
        )
        toggle_counts = np.cumsum(end_if_plain > end_if_quoted)
        is_toggled = (toggle_counts - toggle_counts[anchor_idx]) % 2 == 1
        ends_quoted = (
            np.where(known_quoted, end_if_quoted, end_if_plain)[anchor_idx] ^ is_toggled
        )
        self._reached[state] = ends_quoted[-1]
        return np.where(start_known, known_quoted, np.roll(ends_quoted, 1)), ends_quoted
