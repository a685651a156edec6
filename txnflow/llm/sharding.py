"""Split a corpus into shards balanced by byte size, co-locating related documents where they fit.

Co-located duplicates compress well and cannot leak between training and test shards. The texts are
scanned once, using only built-in functions, and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from txnflow.llm.corpus import read_documents, text_or_empty
from txnflow.llm.label_propagation import (
    MAX_ROUNDS,
    assign_balanced_shards,
    with_prefix_sum,
)
from txnflow.operators.joins import prepare_lookup
from txnflow.session import new_scratch_path, write_table

DEFAULT_NUM_SHARDS = 40

# Storage overhead per document, in addition to its text.
RECORD_BYTES = 16


def shard_documents(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    links: DataFrame | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Return each row's `doc_id`, `size` in bytes, `text_crc32`, and assigned `shard` and `slot`.

    Documents with identical text are linked, as are the id pairs (`a`, `b`) in `links`, such as
    near-duplicates or pages that cite each other. Balance takes priority: a group larger than a
    shard is split. Slots within a shard are numbered consecutively from 0, in hash order.

    Null text is treated as empty. Every row gets a slot, including duplicates and rows with a null
    `doc_id`. A link to a duplicated id resolves to one of its rows. Links to unknown or null ids
    are ignored, as are extra columns. Empty input returns an empty result.
    """
    text = text_or_empty()
    nodes = write_table(
        docs.select(
            "doc_id",
            (octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("digest"),
            monotonically_increasing_id().alias("node"),
        ).withColumn("rank", xxhash64("doc_id", "digest")),
        new_scratch_path(docs.sparkSession, "shard-nodes"),
    )
    edges = _build_duplicate_links(nodes)
    if links is not None:
        edges = edges.union(_map_links_to_nodes(links, nodes))
    assignments = assign_balanced_shards(
        nodes.drop("digest"), edges, shards, max_rounds
    )
    return with_prefix_sum(assignments, lit(1), ["shard"]).select(
        "doc_id", "size", "text_crc32", "shard", col("before").alias("slot")
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards of nearly equal byte size.

    `law` names the balancing metric. `grown_shard` is null because changing the shard count
    recomputes every assignment.
    """
    return shard_documents(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _build_duplicate_links(nodes: DataFrame) -> DataFrame:
    """Link each duplicate to its group's representative, so n duplicates need n edges, not n^2."""
    content_keys = ["digest", "text_crc32", "size"]
    representatives = (
        nodes.groupBy(content_keys)
        .agg(min_by("node", "rank").alias("b"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return nodes.join(prepare_lookup(representatives), content_keys).select(
        col("node").alias("a"), "b"
    )


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    node_lookup = prepare_lookup(nodes.groupBy("doc_id").agg(min_by("node", "rank")))
    return (
        links.select("a", "b")
        .join(node_lookup.toDF("a", "node_a"), "a")
        .join(node_lookup.toDF("b", "node_b"), "b")
        .select("node_a", "node_b")
    )
