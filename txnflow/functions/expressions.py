"""Helpers that ensure an expression is evaluated only once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), body)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` to block predicate pushdown, which would evaluate it again in the filter."""
    return explode(array(value))


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal that the planner parses once."""
    return from_json(lit(json.dumps(value)), data_type)
