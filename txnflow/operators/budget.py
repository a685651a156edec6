"""Validation with a per-file limit on the number of publishable rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from txnflow.operators.joins import prepare_lookup_with_stats
from txnflow.operators.ordering import count_before, with_window_measures
from txnflow.operators.profiles import ProfileSource
from txnflow.operators.validation import enrich_and_validate, is_publishable
from txnflow.session import materialize, new_scratch_path, pin_partitioning, write_table


def validate_within_budget(
    df: DataFrame, profiles: ProfileSource, budget: int, file_col: str, order_col: str
) -> DataFrame:
    """Validate each file's rows, ordered by `order_col`, until `budget` of them are publishable.

    The number of rows needed is only known after the profile lookups, and looking up a whole file
    for a small budget would overload the service. Rows are therefore ranked once and looked up in
    batches, each repartitioned across all tasks. A batch covers a file's remaining budget plus its
    number of failed rows so far, which limits the number of batches. A fully valid file costs
    exactly its budget in lookups, and any other at most twice as many as row-by-row processing.
    """
    if budget < 1:
        raise ValueError("the budget must be at least 1")
    spark = df.sparkSession
    ranked_df = write_table(
        with_window_measures(df, [file_col], [order_col], _rank=count_before()),
        new_scratch_path(spark, "ranked"),
    )
    rank, batches = col("_rank"), []
    batch_df = ranked_df.where(rank < budget).selectExpr(
        "*", f"{budget}L _needed", f"{budget}L _until"
    )
    while True:
        repartitioned_df = batch_df.repartition(
            spark.sparkContext.defaultParallelism, file_col, order_col
        )
        batches.append(
            pin_partitioning(
                materialize(enrich_and_validate(repartitioned_df, profiles))
            )
        )
        next_ranges = prepare_lookup_with_stats(
            _next_rank_ranges(batches[-1], budget, file_col),
            low=F.min("_from"),
            high=F.max("_until"),
        )
        if not next_ranges.row_count:
            break
        # Literal bounds let predicate pushdown skip most of the ranked table.
        batch_df = (
            ranked_df.where(
                rank.between(next_ranges.totals["low"], next_ranges.totals["high"])
            )
            .join(next_ranges.table, file_col)
            .where("_rank >= _from AND _rank < _until")
            .drop("_from")
        )

    validated_df = reduce(DataFrame.unionByName, batches)
    counted_df = with_window_measures(
        validated_df, [file_col], [order_col], _spent=count_before(is_publishable())
    )
    return counted_df.where(col("_spent") < budget).drop(
        "_rank", "_needed", "_until", "_spent"
    )


def _next_rank_ranges(batch_df: DataFrame, budget: int, file_col: str) -> DataFrame:
    """Return the next rank range for each file that is under budget and has not run out of rows."""
    return (
        batch_df.groupBy(file_col, "_needed", "_until")
        .agg(F.max("_rank").alias("_last"), count_if(is_publishable()).alias("_good"))
        .where("_good < _needed AND _last + 1 = _until")
        .selectExpr(file_col, "_needed - _good AS _needed", "_until AS _from")
        .selectExpr("*", f"_from + _needed + (_from - ({budget} - _needed)) AS _until")
    )
