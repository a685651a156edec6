"""Join strategies that handle key skew on the larger side."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, sequence, when
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from txnflow.session import (
    apply_default_settings,
    materialize_with_metrics,
    new_scratch_path,
)

BROADCAST_BYTES_SETTING = "spark.txnflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 200
HOT_KEY_SAMPLE_ROWS = 20_000

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


@dataclass(frozen=True)
class Lookup:
    """The materialized smaller side of a join, with its statistics and join strategy."""

    stored: DataFrame
    row_count: int
    is_broadcast: bool
    totals: Mapping[str, Any]

    @property
    def hint(self) -> str:
        return "broadcast" if self.is_broadcast else "merge"

    @property
    def table(self) -> DataFrame:
        return self.stored.hint(self.hint)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a join hint based on its measured size.

    A small table is broadcast, so the other side needs no shuffle. A larger one is sort-merge
    joined, and adaptive query execution (AQE) splits skewed partitions. AQE requires both sides
    to come directly from a shuffle, so an aggregate on the join key must be materialized first.
    """
    return prepare_lookup_with_stats(df).table


def prepare_lookup_with_stats(df: DataFrame, **aggregates: Column) -> Lookup:
    """Like `prepare_lookup`, but return a `Lookup` with size statistics and `aggregates`."""
    width_exprs = [str(16 * len(df.columns))] + [
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    byte_count = expr(f"coalesce(sum({' + '.join(width_exprs)}), 0)")
    materialized, metrics = materialize_with_metrics(
        df, row_count=count("*"), byte_count=byte_count, **aggregates
    )
    conf = df.sparkSession.conf
    broadcast_enabled = not conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    is_broadcast = broadcast_enabled and metrics["byte_count"] <= max_bytes
    return Lookup(materialized, metrics["row_count"], is_broadcast, metrics)


def bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket `df` in shared scratch storage so that joins on `keys` neither shuffle nor sort it."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    apply_default_settings(
        spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    )
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "bucketed"))
    table = spark.table(table_name)
    # Bucketing requires a catalog table. It is safe to drop now: the plan already has the bucket
    # spec, and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {table_name}")
    return table.hint("merge")


@dataclass(frozen=True)
class Salting:
    """Distributes one join side's rows for each `hot` key across `ways` salt values.

    Intended for joins with streaming state or bucketed tables, where AQE cannot split skewed
    partitions. The choice of hot keys affects only performance, never the join result.
    """

    hot: Sequence[str] = ()
    ways: int = 1

    @classmethod
    def for_rows(cls, df: DataFrame, key: Column) -> Salting:
        """Detect hot keys in a sample of `df`, and use one salt value per core for each."""
        row_count = df.count()
        sample_size = min(row_count, HOT_KEY_SAMPLE_ROWS)
        counts = (
            df.sample(sample_size / max(row_count, 1), seed=0)
            .groupBy(key.alias("key"))
            .count()
        )
        hot_keys = counts.where(
            f"key IS NOT NULL AND count > {1 + sample_size // MAX_HOT_KEYS}"
        ).collect()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return cls(sorted(row.key for row in hot_keys), parallelism)

    def one_salt(self, key: str, *id_cols: str) -> Column:
        """Compute the salt for a row on the skewed side by hashing `id_cols`."""
        return pmod(F.hash(*id_cols), self._ways_of(key))

    def every_salt(self, key: str) -> Column:
        """Replicate a row on the non-skewed side once for each salt value of its key."""
        return explode(sequence(lit(0), self._ways_of(key) - 1))

    def _ways_of(self, key: str) -> Column:
        return when(col(key).isin(list(self.hot)), self.ways).otherwise(1)


class StaticLookup:
    """The static side of a stream-static join, prepared so that only the micro-batch is shuffled.

    A small table is broadcast, and a larger one is bucketed once. `sample_df` holds rows
    representative of the stream, used to detect and salt hot values of the first join key.
    """

    def __init__(
        self, lookup: Lookup, keys: Sequence[str], sample_df: DataFrame | None = None
    ):
        self._keys = list(keys)
        self._table = lookup.table
        self._salting = None
        if not lookup.is_broadcast:
            key = col(keys[0])
            self._salting = (
                Salting() if sample_df is None else Salting.for_rows(sample_df, key)
            )
            salted = lookup.stored.withColumn(
                "_salt", self._salting.every_salt(keys[0])
            )
            self._table = bucketed(salted, [*keys, "_salt"])

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        if self._salting is None:
            return df.join(self._table, self._keys, how)
        salted = df.withColumn(
            "_salt", self._salting.one_salt(self._keys[0], *df.columns)
        )
        return salted.join(self._table, [*self._keys, "_salt"], how).drop("_salt")
