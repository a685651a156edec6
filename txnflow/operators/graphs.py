"""Graph algorithms on edge tables. Neighbours are aggregated without building adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from txnflow.operators.joins import (
    Salting,
    prepare_lookup,
    bucketed,
    prepare_lookup_with_stats,
)
from txnflow.session import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    pin_partitioning,
    write_table,
)

_LEVELS_PER_UNION = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, a member node's ID.

    Each iteration rehashes the nodes and merges each into its lowest-ranked neighbour. This removes
    a constant fraction of the nodes, so even a long chain converges in O(log n) iterations. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
    """
    # Write the edges to a table in each iteration. A checkpoint would retain the planner's size
    # estimate, which is cubed in every iteration until query planning dominates the runtime.
    scratch_path = new_scratch_path(edges.sparkSession, "components")
    mappings = []
    edges = write_table(edges.select("a", "b"), f"{scratch_path}/0")
    while not mappings or not edges.isEmpty():
        mappings.append(prepare_lookup(_find_min_neighbours(edges, seed=len(mappings))))
        edges = write_table(
            _contract_edges(edges, mappings[-1]), f"{scratch_path}/{len(mappings)}"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = prepare_lookup(
            mapping.join(final_labels, "component", "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return labels


class LinkTable:
    """Links between a `node` and a `hub`, prepared once for repeated joins.

    If the table is small, so is the other side of the join, which is then broadcast. A large table
    is bucketed by each join key, with hot keys salted, so that only the other side is shuffled.
    """

    def __init__(self, links: DataFrame):
        lookup = prepare_lookup_with_stats(links)
        self.table = lookup.stored
        self.count = lookup.row_count
        self._by_end = {}
        for join_key in () if lookup.is_broadcast else ("node", "hub"):
            salting = Salting.for_rows(self.table, col(join_key))
            salted = self.table.withColumn(
                "_salt", salting.one_salt(join_key, "node", "hub")
            )
            self._by_end[join_key] = salting, bucketed(salted, [join_key, "_salt"])

    def at(self, join_key: str, df: DataFrame) -> DataFrame:
        """Inner join the links with `df` on `join_key`, either 'node' or 'hub'."""
        if join_key not in self._by_end:
            return self.table.join(broadcast(df), join_key)
        salting, table = self._by_end[join_key]
        salted = df.withColumn("_salt", salting.every_salt(join_key))
        return table.join(salted, [join_key, "_salt"]).drop("_salt")


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `node`.

    `links` has the columns `node` and `hub`; nodes that share a hub are one hop apart. This is a
    multi-source breadth-first search in which each hub propagates only its smallest source, which
    also breaks ties. Visited hubs are pruned once they account for about half of the links.
    """
    # Most hubs have a single node and connect nothing, so filter them out before iterating.
    shared_hubs = prepare_lookup(
        links.groupBy("hub").count().where("count > 1").select("hub")
    )
    active_links = LinkTable(links.join(shared_hubs, "hub"))
    visited = materialize(
        sources.selectExpr("node", "0 AS hops", "node AS source", "0L AS offers")
    )
    prev_frontier = frontier = materialize(
        visited.join(active_links.table, "node", "semi")
    )
    hops = traversed_count = 0
    while True:
        hops += 1
        hubs = (
            active_links.at("node", frontier)
            .groupBy("hub")
            .agg(F.min("source").alias("source"))
        )
        candidates = active_links.at("hub", hubs).selectExpr(
            "node", f"{hops} AS hops", "source", "1L"
        )
        # Any previously visited neighbour must be in one of the last two frontiers.
        nearest = (
            candidates.union(frontier)
            .union(prev_frontier)
            .groupBy("node")
            .agg(
                F.min(struct("hops", "source")).alias("best"),
                count("*").alias("offers"),
            )
            .select("node", "best.*", "offers")
        )
        new_nodes, metrics = materialize_with_metrics(
            nearest.where(col("hops") == hops), offers=F.sum("offers")
        )
        if not metrics["offers"]:
            return visited.drop("offers")
        traversed_count += metrics["offers"]
        if 2 * traversed_count > active_links.count:
            visited_hubs = (
                active_links.table.join(visited, "node", "semi")
                .select("hub")
                .distinct()
            )
            active_links = LinkTable(
                active_links.table.join(prepare_lookup(visited_hubs), "hub", "anti")
            )
            traversed_count = 0
        # Pinning resets the planner's size estimate, which would otherwise grow every iteration.
        prev_frontier = frontier
        frontier = pin_partitioning(new_nodes)
        visited = visited.union(new_nodes)
        if hops % _LEVELS_PER_UNION == 0:
            visited = materialize(visited.repartition("node"))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_by_hash("a"), rank_by_hash("b")).alias("low"),
    )
    return endpoints.groupBy("node").agg(F.min("low")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "from"), "a")
        .join(mapping.toDF("b", "to"), "b")
        .where(col("from") != col("to"))
        .select(least("from", "to").alias("a"), greatest("from", "to").alias("b"))
        .distinct()
    )
