"""Strict numeric parsing. Spark's built-in casts also accept `1.5d`, `0x1p3` and `nan`."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return when(F.abs(number) < math.inf, number)


def parse_double(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a finite double, or return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null (even for `12.0`)."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
