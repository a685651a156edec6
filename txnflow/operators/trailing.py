"""Lagged cumulative sums per key, for computing trailing time windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, last, lit, struct, when

from txnflow.operators.ordering import (
    find_slice_boundaries,
    max_before,
    with_window_measures,
    sum_before,
)


@dataclass(frozen=True)
class TrailingSum:
    """The sum of `column` over the window [t - `span`, t) for a row at time t.

    Time is divided into buckets of length `span`, and the sum is a prefix of the current bucket
    plus a suffix of the previous one. Nothing is subtracted, so values outside the window cannot
    introduce floating-point error.
    """

    column: str
    span: int

    def bucket(self, time_expr: str) -> str:
        return f"(({time_expr}) - pmod({time_expr}, {self.span})) div {self.span}"


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lags: Mapping[str, int],
    sum_cols: Sequence[str],
    **trailing_sums: TrailingSum,
) -> DataFrame:
    """For each `{name: lag}`, add a struct summarizing the key's rows strictly before time - lag.

    The struct holds the cumulative sums of `sum_cols` and `latest`, the maximum time. A trailing
    count is then the difference of two structs, which takes linear time, whereas a sliding frame
    would recompute every window. Subtracting doubles is inexact, so use `trailing_sums` for those.
    `time_col` values, lags and spans must be integers; `df` should be materialized.
    """
    boundaries = find_slice_boundaries(df, keys, [time_col, id_col])
    if boundaries is None:
        return _history_by_window_frames(
            df, keys, time_col, lags, sum_cols, trailing_sums
        )
    small_key_history = _history_by_window_frames(
        boundaries.join(df, "anti"), keys, time_col, lags, sum_cols, trailing_sums
    )
    large_key_history = _history_by_probe_rows(
        boundaries.join(df, "semi"),
        keys,
        time_col,
        id_col,
        lags,
        sum_cols,
        trailing_sums,
    )
    return small_key_history.unionByName(large_key_history)


def _history_by_window_frames(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lags: Mapping[str, int],
    sum_cols: Sequence[str],
    trailing_sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute history with expanding window frames, for keys that fit in a single task."""
    time_window = Window.partitionBy(*keys).orderBy(time_col)

    def build_history(lag: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, -lag - 1)
        sums = (_null_to_zero(F.sum(name).over(frame)).alias(name) for name in sum_cols)
        return struct(*sums, F.max(time_col).over(frame).alias("latest"))

    df = df.withColumns({name: build_history(lag) for name, lag in lags.items()})
    for name, spec in trailing_sums.items():
        bucket_window = Window.partitionBy(*keys, "_bucket")
        total = F.sum(spec.column)
        prefix_sum = total.over(
            bucket_window.orderBy(time_col).rangeBetween(Window.unboundedPreceding, -1)
        )
        lookback = time_window.orderBy(desc(time_col)).rangeBetween(
            Window.unboundedPreceding, spec.span
        )
        suffix_sum = when(
            last("_bucket").over(lookback) < col("_bucket"), last("_end").over(lookback)
        )
        df = (
            df.withColumn("_bucket", expr(spec.bucket(time_col)))
            .withColumn("_end", total.over(bucket_window.orderBy(desc(time_col))))
            .withColumn(name, _null_to_zero(prefix_sum) + _null_to_zero(suffix_sum))
            .drop("_bucket", "_end")
        )
    return df


def _history_by_probe_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lags: Mapping[str, int],
    sum_cols: Sequence[str],
    trailing_sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute history for large, sliced keys by inserting a probe row at each lookback time.

    Probes sort before data rows with the same time, which excludes ties from the history. Each
    bucket of a trailing sum has two window partitions (`_lane`): one in ascending time order for
    prefix sums, and one in descending order for suffix sums.
    """

    def marker_sql(
        probe: str, time_expr: str, lane: str = "''", value: str = "NULL"
    ) -> str:
        return f"struct('{probe}' AS _probe, {time_expr} AS _at, {lane} AS _lane, {value} AS _value)"

    markers = [
        marker_sql("", time_col),
        *(marker_sql(name, f"{time_col} - {lag}") for name, lag in lags.items()),
    ]
    for name, spec in trailing_sums.items():
        bucket = spec.bucket(time_col)
        markers += [
            marker_sql("", time_col, f"'{name}>' || {bucket}", spec.column),
            marker_sql(name, time_col, f"'{name}>' || {bucket}"),
            marker_sql("", f"-{time_col}", f"'{name}<' || {bucket}", spec.column),
            marker_sql(
                name, f"{spec.span} + 1 - {time_col}", f"'{name}<' || ({bucket} - 1)"
            ),
        ]
    timeline = df.selectExpr("*", f"inline(array({', '.join(markers)}))")
    is_data_row = col("_probe") == ""
    running_totals = with_window_measures(
        timeline.withColumn("_is_row", is_data_row),
        [*keys, "_lane"],
        ["_at", "_is_row", id_col],
        _latest=max_before(when(is_data_row, col(time_col))),
        _part=sum_before(col("_value")),
        **{f"_{name}": sum_before(when(is_data_row, col(name))) for name in sum_cols},
    )

    def build_history(probe: str) -> Column:
        field_exprs = (
            f"max(if(_probe = '{probe}', _{field}, NULL)) AS {field}"
            for field in [*sum_cols, "latest"]
        )
        return expr(f"struct({', '.join(field_exprs)}) AS {probe}")

    sums = (
        expr(f"sum(if(_probe = '{name}', _part, NULL)) AS {name}")
        for name in trailing_sums
    )
    return running_totals.groupBy(*df.columns).agg(*map(build_history, lags), *sums)


def _null_to_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
