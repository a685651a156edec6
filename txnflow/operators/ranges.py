"""Aggregate over the ranges that cover a point, without a range join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from txnflow.operators.joins import prepare_lookup
from txnflow.session import materialize_with_metrics

# Each block consists of 2 ** LEVEL_BITS blocks from the level below.
LEVEL_BITS = 5


def aggregate_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    at: str,
    first: str,
    last: str,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """For each point (`keys`, `at`), aggregate columns of the ranges `first..last` that cover it.

    `aggregates` maps a column of `ranges` to a function that can be reapplied to its own partial
    results, such as `F.sum` or `F.min`. A point that no range covers gets nulls.

    Each range is split into a few aligned blocks, which are pre-aggregated. A point then looks up
    just one block per level, regardless of how wide the ranges are or how many overlap.
    """
    ranges, metrics = materialize_with_metrics(
        ranges.where(f"{first} <= {last}"),
        widest=expr(f"max(double({last}) - {first})"),
    )
    max_shift = (
        min(60, int(metrics["widest"] or 1).bit_length() - 1) // LEVEL_BITS * LEVEL_BITS
    )
    shifts = explode(sequence(lit(0), lit(max_shift), lit(LEVEL_BITS)))
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]

    blocks = _split_into_blocks(
        ranges.withColumn("_shift", shifts), first, last, max_shift
    )
    blocks = prepare_lookup(blocks.groupBy(*keys, "_shift", "_block").agg(*agg_exprs))
    return (
        points.withColumn("_shift", shifts)
        .withColumn("_block", expr(f"shiftright({at}, _shift)"))
        .join(blocks, [*keys, "_shift", "_block"], "left")
        .groupBy(*keys, at)
        .agg(*agg_exprs)
    )


def _split_into_blocks(
    ranges: DataFrame, first: str, last: str, max_shift: int
) -> DataFrame:
    """Explode each range into the blocks it fully contains but whose parent block it does not.

    Each `_block` spans 2 ** `_shift` points.
    """

    def first_block_sql(shift: str) -> str:
        return f"shiftright({first} - 1, {shift}) + 1"

    def last_block_sql(shift: str) -> str:
        mask = f"(shiftleft(1L, {shift}) - 1)"
        return f"shiftright({last}, {shift}) - int(({last} & {mask}) <> {mask})"

    def sequence_sql(low: str, high: str) -> str:
        return f"if({low} <= {high}, sequence({low}, {high}), array())"

    parent_shift = f"least(_shift + {LEVEL_BITS}, {max_shift})"
    left_end = f"shiftleft(_parent_low, {LEVEL_BITS}) - 1"
    covered_end = f"(shiftleft(_parent_high, {LEVEL_BITS}) | {(1 << LEVEL_BITS) - 1})"
    return ranges.selectExpr(
        "*",
        f"{first_block_sql('_shift')} AS _low",
        f"{last_block_sql('_shift')} AS _high",
        f"{first_block_sql(parent_shift)} AS _parent_low",
        f"{last_block_sql(parent_shift)} AS _parent_high",
    ).selectExpr(
        "*",
        f"""explode(if(_shift = {max_shift} OR _parent_low > _parent_high,
            {sequence_sql("_low", "_high")},
            concat({sequence_sql("_low", left_end)}, {sequence_sql(f"try_add({covered_end}, 1)", "_high")})
        )) AS _block""",
    )
