"""Exact counts of words, symbols and repetition in a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

from txnflow.functions.expressions import let
from txnflow.llm.arrays import index_range, total

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
SHORT_WORD_CHARS = 3
REPEAT_WORDS = 3


def text_measures(text: Column) -> Column:
    """Return a struct of counts for `text`. Words are delimited by ASCII whitespace."""

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_ended_lines": size(F.filter(lines, _is_sentence_end)),
            "n_short_words": _count_words(text, rf"\p{{L}}{{1,{SHORT_WORD_CHARS}}}"),
            "n_letterless_words": _count_words(text, rf"[^\p{{L}}{WHITE_SPACE}]++"),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
            "n_mark_runs": regexp_count(text, lit(f"[!?{SYMBOLS}][!?{SYMBOLS}]+")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(
        words, lambda words: let(lines, lambda lines: compute_counts(words, lines))
    )


def repeated_words(words: Column, width: int = REPEAT_WORDS) -> Column:
    """Count the words covered by any n-gram of `width` words that occurs more than once.

    Candidates are found by sorting longs that pack each n-gram's hash (high bits) and position
    (low bits). Only those few are compared as strings, so hash collisions cannot affect the count.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(width)]

    def encode_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(starts, lambda start, i: start - get(starts, i - 1))
        return total(transform(deltas, lambda delta: least(delta, lit(width)))).cast(
            "long"
        )

    keys = transform(index_range(size(words) - (width - 1)), encode_key)
    candidates = _filter_duplicates_by_prefix(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicates_by_prefix(
        transform(candidates, decode_key), lambda ngram: ngram["text"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicates_by_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the values whose prefix occurs more than once. Values must sort by that prefix first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            adjacent_prefixes = (
                get_prefix(get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return get_prefix(value).isin(*adjacent_prefixes)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), keep_duplicates)


def _count_words(text: Column, pattern: str) -> Column:
    word_pattern = f"[{WHITE_SPACE}]{pattern}(?![^{WHITE_SPACE}])"
    return regexp_count(concat(lit(" "), text), lit(word_pattern))


def _is_sentence_end(line: Column) -> Column:
    return substring(rtrim(line), -1, 1).isin(*'.!?"”。')
