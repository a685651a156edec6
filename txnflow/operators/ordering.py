"""Window functions that stay parallel under heavy key skew.

`Window.partitionBy(key)` sorts each key in a single task. Here a large key is first split into
slices of consecutive rows, using boundaries sampled from the data. Each slice is windowed
separately and then combined with the other slices' contributions, using one summary row per
slice. Sampling affects only the boundaries; the results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnflow.operators.joins import prepare_lookup, prepare_lookup_with_stats
from txnflow.session import materialize, materialize_with_count

SLICE_ROWS_SETTING = "spark.txnflow.sliceRows"
DEFAULT_SLICE_ROWS = 64_000
SAMPLES_PER_SLICE = 16
# Caps the size of the boundary table. Beyond this limit, slices get larger instead.
MAX_SLICES = 65_536


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over a key's rows that can be computed per slice and merged.

    `scan(value, window)` evaluates it within a slice, and also across the slice summaries.
    `summary(value, sort_key)` aggregates a whole slice into one value.
    `merge(within, across)` combines both results; `across` is null for keys that were not split.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Get `columns` from the previous row as a struct, or null for a key's first row."""
    return WindowMeasure(
        struct(*columns),
        scan=lambda value, window: lag(value).over(window),
        summary=max_by,
        merge=coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Sum `value` over all preceding rows, giving 0 if there are none."""
    return WindowMeasure(
        value,
        scan=lambda value, window: coalesce(
            F.sum(value).over(_earlier(window)), lit(0)
        ),
        summary=lambda value, _: F.sum(value),
        merge=lambda within, across: within + coalesce(across, lit(0)),
    )


def count_before(condition: Column | None = None) -> WindowMeasure:
    """Count the preceding rows, optionally only those that match `condition`."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column) -> WindowMeasure:
    """Get the maximum `value` over all preceding rows, or null if there are none."""
    return WindowMeasure(
        value,
        scan=lambda value, window: F.max(value).over(_earlier(window)),
        summary=lambda value, _: F.max(value),
        merge=greatest,
    )


def sum_per_key(value: Column) -> WindowMeasure:
    """Sum `value` over all rows with the same key, regardless of order."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        value,
        scan=lambda value, window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda value, _: F.sum(value),
        merge=lambda within, across: coalesce(across, within),
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioning by `keys` and sorting ascending by `order`.

    `order` should be unique within a key, since tied rows cannot be split across slices. `df` is
    read up to three times, so pass a table or a materialized DataFrame.
    """
    boundaries = find_slice_boundaries(df, keys, order)
    if boundaries is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: m.scan(m.value, window) for name, m in measures.items()}
        )

    sort_key = struct(*order)
    sliced = boundaries.with_slices(df, sort_key)
    cross_slice_window = Window.partitionBy("_large_key").orderBy("_slice")
    cross_slice_results = (
        sliced.where(col("_large_key").isNotNull())
        .groupBy("_large_key", "_slice")
        .agg(
            *(m.summary(m.value, sort_key).alias(name) for name, m in measures.items())
        )
        .select(
            "_large_key",
            "_slice",
            struct(
                *(
                    m.scan(col(name), cross_slice_window).alias(name)
                    for name, m in measures.items()
                )
            ).alias("_carried"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.withColumns(
            {name: m.scan(m.value, slice_window) for name, m in measures.items()}
        )
        .join(prepare_lookup(cross_slice_results), ["_large_key", "_slice"], "left")
        .withColumns(
            {
                name: m.merge(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .select(*df.columns, *measures)
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted slice boundaries, stored as one row per large key."""

    table: DataFrame
    keys: Sequence[str]
    most_per_key: int

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` with the large keys; 'semi' keeps their rows and 'anti' keeps all others."""
        return df.join(self.table, struct(*self.keys) == col("_key"), how)

    def with_slices(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add `_large_key` and `_slice`, the number of boundaries <= `sort_key` (binary search)."""
        sliced = self.join(df, "left").withColumn("_slice", lit(0))
        slice_index = col("_slice")
        for bit in reversed(range(self.most_per_key.bit_length())):
            step = 1 << bit
            reaches_boundary = get("_cuts", slice_index + (step - 1)) <= sort_key
            sliced = sliced.withColumn(
                "_slice", slice_index + when(reaches_boundary, step).otherwise(0)
            )
        return sliced.drop("_key", "_cuts")


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SliceBoundaries | None:
    """Return slice boundaries for keys too large for one task, or None if there are no such keys."""
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    is_sampled = pmod(xxhash64(*keys, *order), lit(rows_per_slice // stride)) == 0
    sample, sample_size = materialize_with_count(
        df.where(is_sampled).select(
            struct(*keys).alias("_key"), struct(*order).alias("position")
        )
    )
    if sample_size < stride:
        return None

    max_samples = MAX_SLICES * stride
    positions = sort_array(collect_list("position"))
    lookup = prepare_lookup_with_stats(
        sample.sample(min(1.0, max_samples / sample_size), seed=0)
        .groupBy("_key")
        .agg(F.filter(positions, lambda _, i: i % stride == stride - 1).alias("_cuts"))
        .where(size("_cuts") > 0)
        .withColumn("_large_key", monotonically_increasing_id()),
        most_per_key=F.max(size("_cuts")),
    )
    return (
        SliceBoundaries(lookup.table, keys, lookup.totals["most_per_key"])
        if lookup.row_count
        else None
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number in ascending `order`. Ties are broken arbitrarily."""
    materialized = materialize(
        df.withColumns(
            {
                "_all": lit(0),
                "_order": struct(*order),
                "_tie": monotonically_increasing_id(),
            }
        )
    )
    numbered = with_window_measures(
        materialized, ["_all"], ["_order", "_tie"], **{output_col: count_before()}
    )
    return numbered.select(*df.columns, output_col)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so large groups need no slicing.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
