"""Array column expressions that scale near-linearly with array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from txnflow.functions.expressions import let


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine` in O(log n) passes over the array."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        num_passes = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(index_range(num_passes), array, apply_scan_step)

    return let(values, scan)
