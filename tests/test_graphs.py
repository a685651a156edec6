"""Tests for connected components and nearest-source search."""

from itertools import pairwise

from pyspark.sql.functions import collect_list, sort_array

from tests.samples import make_df
from txnflow.operators.graphs import connected_components, find_nearest_sources


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        (-1, -1),
        (1, 0),
    ]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == [[-1], chain, star]
    assert all(component in nodes for component, nodes in members)


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark):
    hubs = ["za", "ab", "bc", "cy", "cde", "ef", "pq"]
    links_df = make_df(
        spark, "node string, hub string", [(node, hub) for hub in hubs for node in hub]
    )
    nearest_df = find_nearest_sources(
        links_df, make_df(spark, "node string", ["x", "y", "z"])
    )
    actual = [
        f"{node}{hops}{source}" for node, hops, source in sorted(nearest_df.collect())
    ]
    assert actual == ["a1z", "b2y", "c1y", "d2y", "e2y", "f3y", "x0x", "y0y", "z0z"]
