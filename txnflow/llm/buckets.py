"""Assign nodes that share an LSH bucket to bounded-size tiles for pairwise comparison.

A large group of near-duplicates creates an oversized bucket in almost every band, and its pairs
would be compared in each one. To avoid this, nodes that share several oversized buckets with the
same leader are grouped into a family. Pairs within a family are compared in a dedicated bucket;
in other buckets, its members only need comparing with nodes outside the family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
)

from txnflow.llm.tiles import FAMILY_BAND, TILE_KEYS
from txnflow.operators.joins import prepare_lookup

# A bucket above either limit is oversized. BLOCK_SHINGLES is also an approximate cap per block.
BLOCK_NODES = 128
BLOCK_SHINGLES = 200_000

MIN_SHARED_BUCKETS = 3

_BUCKET_KEYS = ["band", "bucket"]


def find_shared_buckets(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Return the members of buckets with at least two nodes, flagging oversized buckets `crowded`."""
    postings = nodes.where("shingles > 0").select(
        "node", "shingles", posexplode("signature").alias(*_BUCKET_KEYS)
    )
    is_oversized = (count("*") > block_nodes) | (F.sum("shingles") > BLOCK_SHINGLES)
    shared_buckets = (
        postings.groupBy(_BUCKET_KEYS)
        .agg(count("*").alias("nodes"), is_oversized.alias("crowded"))
        .where("nodes > 1")
        .drop("nodes")
    )
    return postings.join(prepare_lookup(shared_buckets), _BUCKET_KEYS)


def find_families(members: DataFrame) -> DataFrame:
    """Return `node`, `shingles` and `family`, the most central leader sharing enough buckets.

    A bucket's leader is the node that appears in the most oversized buckets, and is therefore
    closest to the centre of its group. A peripheral leader would cover only part of the group.
    """
    oversized = members.where("crowded")
    centrality = prepare_lookup(oversized.groupBy("node").count())
    leaders = (
        oversized.join(centrality, "node")
        .groupBy(_BUCKET_KEYS)
        .agg(F.max(struct("count", "node")).alias("leader"))
    )
    return (
        oversized.join(prepare_lookup(leaders), _BUCKET_KEYS)
        .groupBy("node", "shingles", "leader")
        .count()
        .where(col("count") >= MIN_SHARED_BUCKETS)
        .groupBy("node", "shingles")
        .agg(F.max("leader")["node"].alias("family"))
    )


def assign_bucket_tiles(
    members: DataFrame, families: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign tiles covering all pairs per bucket, except within an oversized one's largest family."""
    oversized = members.where("crowded").join(families.drop("shingles"), "node", "left")
    largest_families = (
        oversized.where("family IS NOT NULL")
        .groupBy(*_BUCKET_KEYS, "family")
        .count()
        .groupBy(_BUCKET_KEYS)
        .agg(max_by("family", "count").alias("largest"))
    )
    oversized = oversized.join(prepare_lookup(largest_families), _BUCKET_KEYS, "left")
    small_bucket_tiles = members.where("NOT crowded").selectExpr(
        *_BUCKET_KEYS, "0", "0", "0", "node"
    )
    return _assign_tiles(
        oversized, expr("(family = largest) IS TRUE"), block_nodes
    ).union(small_bucket_tiles)


def assign_family_tiles(
    families: DataFrame, is_inner: Column, block_nodes: int
) -> DataFrame:
    """Assign tiles covering all pairs per family, except where both members match `is_inner`."""
    members = families.selectExpr("*", f"{FAMILY_BAND} AS band", "family AS bucket")
    return _assign_tiles(members, is_inner, block_nodes)


def _assign_tiles(members: DataFrame, is_inner: Column, block_nodes: int) -> DataFrame:
    """Split buckets into outer and inner blocks, and tile every block pair except inner-inner."""

    def count_blocks(condition: Column) -> Column:
        # Scale block size with the bucket to limit both the block count and node replication.
        base_block_count = count_if(condition) / block_nodes
        by_nodes = least(base_block_count, 2 * sqrt(base_block_count))
        by_shingles = F.sum(when(condition, col("shingles"))) / BLOCK_SHINGLES
        return least(ceil(greatest(by_nodes, by_shingles)), count_if(condition)).cast(
            "int"
        )

    block_counts = members.groupBy(_BUCKET_KEYS).agg(
        count_blocks(~is_inner).alias("outer_blocks"),
        count_blocks(is_inner).alias("inner_blocks"),
    )
    num_outer = col("outer_blocks")
    num_inner = col("inner_blocks")
    node_hash = F.hash("node")
    paired_blocks = sequence(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        members.join(prepare_lookup(block_counts.where(num_outer > 0)), _BUCKET_KEYS)
        .withColumn("block", when(is_inner, num_outer + pmod(node_hash, num_inner)))
        .withColumn("block", coalesce("block", pmod(node_hash, num_outer)))
        .withColumn("other", explode(paired_blocks))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .select(*TILE_KEYS, "block", "node")
    )
