"""Exact percentiles. Spark's built-ins hold all distinct values of a group in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from txnflow.operators.ordering import with_window_measures, sum_before, sum_per_key
from txnflow.session import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each non-null value per group, returning `keys`, `value` and `weight` (the count)."""
    non_null_df = df.where(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("weight")
    )


def percentiles(counts: DataFrame, keys: Sequence[str], **percents: int) -> DataFrame:
    """Return the value at rank ceil(n * percent / 100) for each group with total weight n."""
    return _rank_and_group(counts, keys).agg(
        *(
            _value_at_rank(expr(f"(size * {percent} + 99) div 100")).alias(name)
            for name, percent in percents.items()
        )
    )


def medians(counts: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return each group's `size` and median, averaging the two middle values for an even size."""
    lower = _value_at_rank(expr("(size + 1) div 2"))
    upper = _value_at_rank(expr("size div 2 + 1"))
    return _rank_and_group(counts, keys).agg(
        F.max("size").alias("size"), (lower / 2 + upper / 2).alias(output_col)
    )


def _rank_and_group(counts: DataFrame, keys: Sequence[str]) -> GroupedData:
    weight = col("weight")
    ranked = with_window_measures(
        materialize(counts),
        keys,
        ["value"],
        below=sum_before(weight),
        size=sum_per_key(weight),
    )
    return ranked.groupBy(*keys)


def _value_at_rank(rank: Column) -> Column:
    return F.max(when(col("below") < rank, col("value")))
