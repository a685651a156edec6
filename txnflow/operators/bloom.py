"""A split-block Bloom filter stored as a table, so it can scale beyond one machine's memory.

Each id sets one bit in each word of a single block; see Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters" (WEA 2007). Building the filter is therefore an
aggregation by block, and probing it is a single join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, expr, lit, pmod, xxhash64

from txnflow.sources.files import Folder

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1 in 500.
BITS_PER_ID = 14

_WORD_COLUMNS = [f"word_{i}" for i in range(WORDS_PER_BLOCK)]
_BLOCK_COUNT_FILE = "_block_count"


def write_filter(df: DataFrame, column: str, path: str) -> None:
    """Write a Bloom filter of `column`, sized by its approximate cardinality, to a new `path`."""
    distinct_count = df.agg(approx_count_distinct(column, 0.03)).first()[0]
    block_count = max(
        1, math.ceil(distinct_count * BITS_PER_ID / (64 * WORDS_PER_BLOCK))
    )
    blocks = df.groupBy(_block(column, block_count).alias("_block")).agg(
        *(
            expr(f"bit_or({_bit_expr(column, i)}) AS {word}")
            for i, word in enumerate(_WORD_COLUMNS)
        )
    )
    blocks.write.parquet(path)
    Folder(df.sparkSession, path).write_text_once(_BLOCK_COUNT_FILE, str(block_count))


def probe_filter(df: DataFrame, column: str, path: str, output_col: str) -> DataFrame:
    """Add `output_col`: true for every value in the filter, and false for nearly all others."""
    spark = df.sparkSession
    block_count = int(Folder(spark, path).read_text(_BLOCK_COUNT_FILE))
    schema = ", ".join(f"{name} bigint" for name in ["_block", *_WORD_COLUMNS])
    all_bits_set = " AND ".join(
        f"({word} & {_bit_expr(column, i)}) <> 0"
        for i, word in enumerate(_WORD_COLUMNS)
    )
    return (
        df.withColumn("_block", _block(column, block_count))
        .join(spark.read.schema(schema).parquet(path), "_block", "left")
        .select(*df.columns, expr(f"({all_bits_set}) IS TRUE").alias(output_col))
    )


def _block(column: str, block_count: int) -> Column:
    return pmod(xxhash64(column), lit(block_count))


def _bit_expr(column: str, word_idx: int) -> str:
    """Return SQL for a word's bit mask. Each word uses a different six bits of a second hash."""
    return f"shiftleft(1L, int(shiftright(xxhash64(1, {column}), {6 * word_idx}) & 63))"
