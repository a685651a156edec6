"""Jaccard similarity self-join and near-duplicate removal based on word n-grams.

1. Compute a digest and a MinHash signature of each document's shingle set in a single pass.
   All documents with identical sets collapse into one node.
2. Group nodes that share an LSH band into bounded-size tiles, where Bayesian pruning discards
   nearly all dissimilar pairs.
3. Fetch the text for the remaining candidates only, and verify their pairs exactly.
4. Emit one row per linked node from each tile, then derive link counts and clusters.

Pairs are never materialized as rows, and buckets are never capped. In a large family of near
duplicates, one comparison per member proves that those near the centre are mutually similar, so
only the rest need pairwise comparison. Deduplication needs only the clusters, so it skips pairs in
which both nodes are similar to their family's leader.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from txnflow.llm import buckets, cores, tiles
from txnflow.llm.buckets import BLOCK_NODES
from txnflow.llm.corpus import carried, read_documents, restore_columns
from txnflow.llm.minhash import SimilarityConfig
from txnflow.llm.ragged import RaggedArray
from txnflow.llm.shingles import build_shingle_sets
from txnflow.operators.graphs import connected_components
from txnflow.operators.joins import prepare_lookup, prepare_lookup_with_stats
from txnflow.session import materialize, new_scratch_path, write_table


@dataclass(frozen=True)
class _Clusters:
    """Cluster assignments. `rows` holds each row's `doc_id`, `row_key` and `digest`. `related` maps
    each linked digest to `n_links` and its cluster representative `first` (`doc_id`, `row_key`).
    """

    rows: DataFrame
    related: DataFrame

    def per_row(self, how: str) -> DataFrame:
        return self.rows.join(self.related, "digest", how)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster similar documents and return `doc_id`, `class_id` and `n_links` for each row.

    `n_links` is the number of other similar rows, including exact duplicates. A class is a
    connected component, identified by its minimum `doc_id` (null only if all its ids are null).

    Tokenization is case-sensitive and splits on ASCII whitespace. A text with too few words forms
    one shingle. Null, empty and blank texts are duplicates of each other, as are repeated rows.
    Other columns are ignored. Empty input produces an empty result.
    """
    return (
        _build_clusters(docs, similarity, block_nodes, every_link=True)
        .per_row("left")
        .select(
            "doc_id",
            coalesce("first.doc_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each of the `similarity_classes`, with all columns.

    Only one row is kept on a tie. `docs` is scanned more than once, so pass a materialized table.
    """
    is_representative = col("row_key") == col("first.row_key")
    duplicate_keys = prepare_lookup(
        _build_clusters(docs, similarity, block_nodes, every_link=False)
        .per_row("inner")
        .groupBy("row_key")
        .agg(F.max(is_representative).alias("stays"), count("*").alias("rows"))
        .where("NOT stays OR rows > 1")
    )
    keyed_docs = carried(docs, docs.columns, _row_key().alias("row_key"))
    deduplicated = keyed_docs.join(duplicate_keys, "row_key", "anti")
    repeated_keys = prepare_lookup_with_stats(duplicate_keys.where("stays"))
    if repeated_keys.row_count:
        representatives = keyed_docs.join(
            repeated_keys.table, "row_key", "semi"
        ).dropDuplicates(["row_key"])
        deduplicated = deduplicated.unionByName(representatives)
    return restore_columns(deduplicated, docs.columns)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using 5-word shingles and a 0.8 threshold."""
    return similarity_classes(read_documents(spark, data_dir))


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int, every_link: bool
) -> _Clusters:
    texts = docs.select("doc_id", _row_key().alias("row_key"), "text")
    sketches = texts.select("doc_id", "row_key", _sketch(similarity).alias("sketch"))
    rows = _materialize(sketches.select("doc_id", "row_key", "sketch.*"))
    nodes = _materialize(
        rows.groupBy("digest", "shingles", "signature")
        .agg(
            F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias(
                "first"
            ),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = _find_links(nodes, texts, similarity, block_nodes, every_link)
    return _Clusters(rows, prepare_lookup(_summarize_components(nodes, links)))


def _row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Identical rows share a key."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def _sketch(similarity: SimilarityConfig) -> Column:
    @arrow_udf("digest binary, shingles long, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets[i]) for i in range(len(shingle_sets))
        ]
        band_counts = np.full(len(shingle_sets), similarity.bands)
        signatures = RaggedArray.of_lengths(
            similarity.signatures(shingle_sets).ravel(), band_counts
        )
        fields = [
            pa.array(digests, pa.binary()),
            pa.array(shingle_sets.lengths),
            signatures.to_lists(),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "shingles", "signature"])

    return sketch("text")


def _find_links(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
    every_link: bool,
) -> DataFrame:
    """Return (`node`, `root`, `links`) rows for every link, or just enough to connect clusters."""
    members = _materialize(buckets.find_shared_buckets(nodes, block_nodes))
    families = prepare_lookup_with_stats(buckets.find_families(members))
    verify_pairs = partial(
        _verify_candidate_pairs,
        families=families.table,
        texts=texts,
        similarity=similarity,
    )
    bucket_tiles = buckets.assign_bucket_tiles(members, families.table, block_nodes)
    if not families.row_count:
        return verify_pairs(bucket_tiles, nodes)
    if every_link:
        known_links = _find_core_links(
            families.stored, nodes, texts, similarity, block_nodes
        )
    else:
        leader_tiles = buckets.assign_family_tiles(
            families.stored, expr("node != family"), block_nodes
        )
        known_links = verify_pairs(
            leader_tiles, nodes.join(families.table, "node", "semi")
        )
    # Family members already covered by these links do not need to be compared with each other.
    family_members = families.stored.join(
        known_links.groupBy("node").count(), "node", "left"
    )
    family_tiles = buckets.assign_family_tiles(
        family_members, isnotnull("count"), block_nodes
    )
    return verify_pairs(bucket_tiles.union(family_tiles), nodes).union(known_links)


def _find_core_links(
    families: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Find the links within the core of each family that is too large for a single block."""
    family_sizes = families.groupBy("family").count()
    large_families = prepare_lookup_with_stats(
        family_sizes.where(col("count") > block_nodes)
    )
    if not large_families.row_count:
        return families.selectExpr("node", "node AS root", "0L AS links").limit(0)
    members = nodes.join(families.join(large_families.table, "family", "semi"), "node")
    member_texts = _materialize(_with_text(members, texts, "family", "copies"))
    return cores.count_core_links(
        _materialize(cores.find_core_members(member_texts, similarity).distinct())
    )


def _with_text(nodes: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """Return `node`, `columns` and the representative row's `text`, once per copy of that row."""
    lookup = prepare_lookup(nodes.select("node", *columns, "first.row_key"))
    return texts.join(lookup, "row_key").select("node", *columns, "text")


def _verify_candidate_pairs(
    seats: DataFrame,
    nodes: DataFrame,
    families: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune each tile's candidate pairs by signature, then verify the rest against their texts."""
    node_signatures = nodes.join(families.drop("shingles"), "node", "left").selectExpr(
        "node", "copies", "signature", "coalesce(family, -1 - node) AS family"
    )
    candidates = _materialize(
        _group_by_tile(
            seats.join(node_signatures, "node"), "family", "signature"
        ).mapInArrow(
            partial(tiles.screen, similarity=similarity), seats.schema.toNullable()
        )
    )
    candidate_texts = _with_text(
        nodes.join(candidates, "node", "semi"), texts
    ).dropDuplicates(["node"])
    members = candidates.join(candidate_texts, "node").join(node_signatures, "node")
    return _materialize(
        _group_by_tile(members, "family", "signature", "copies", "text").mapInArrow(
            partial(tiles.verify, similarity=similarity),
            "node long, root long, links long",
        )
    )


def _materialize(df: DataFrame) -> DataFrame:
    return write_table(df, new_scratch_path(df.sparkSession, "jaccard-join"))


def _group_by_tile(seats: DataFrame, *columns: str) -> DataFrame:
    members = sort_array(collect_list(struct("block", "node", *columns)))
    # Tile cost is quadratic in its size, so pin the partition count to prevent AQE coalescing.
    num_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = seats.repartition(num_partitions, *tiles.TILE_KEYS)
    return repartitioned.groupBy(*tiles.TILE_KEYS).agg(members.alias("members"))


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.where("node != root").selectExpr("node a", "root b")
    )
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = materialize(
        nodes.drop("signature")
        .join(link_counts, "node", "left")
        .where("copies > 1 OR links > 0")
        .select(
            "digest",
            "first",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    representatives = prepare_lookup(
        linked_nodes.groupBy("component").agg(F.min("first").alias("first"))
    )
    return (
        linked_nodes.drop("first").join(representatives, "component").drop("component")
    )
