"""Parse dead letters, the stored bodies of failed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, posexplode, when

from txnflow.functions.documents import parse_json
from txnflow.functions.expressions import pushdown_barrier


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse each `body` into `records`, an array with one JSON string per element.

    If the body is not a single complete JSON array, `records` is null and `body` is preserved.
    Otherwise `body` is set to null.
    """
    parsed = dead_letters.withColumn(
        "records", pushdown_barrier(parse_json(col("body"), "array<string>"))
    )
    return parsed.withColumn("body", when(col("records").isNull(), col("body")))


def explode_dead_letters(parsed: DataFrame) -> DataFrame:
    """Explode parsed dead letters into records, with `place` (index), `json` and `transactionid`."""
    return (
        parsed.select("*", posexplode("records").alias("place", "json"))
        .select("*", inline(array(from_json("json", "transactionid string"))))
        .drop("body", "records")
    )
