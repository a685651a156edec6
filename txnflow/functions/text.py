"""Expressions for string and binary columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, make_valid_utf8, trim, when


def non_empty(*columns: str) -> Column:
    """Return a predicate matching rows where none of the given columns is null or empty."""
    return reduce(operator.and_, (col(column) != "" for column in columns))


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label so that its variants compare equal."""
    return lower(trim(column))


def label(column: str) -> Column:
    """Return the normalized label, or 'unknown' if it is null or blank."""
    return when(trim(column) != "", normalize_label(column)).otherwise("unknown")


def encode_utf8(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))
