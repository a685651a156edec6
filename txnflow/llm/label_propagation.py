"""Balanced graph partitioning into equal-sized shards with a small edge cut.

In each round, every node proposes a move to the shard holding most of its neighbours. The quota
between two shards is the volume moving in the opposite direction plus a share of the target's spare
capacity. Within a quota, moves with the highest gain take priority. See Ugander and Backstrom,
"Balanced Label Propagation for Partitioning Massive Graphs" (WSDM 2013).

To avoid skew, neighbours are counted rather than collected and prefix sums are computed in blocks,
so any node or shard is spread across tasks. Only byte totals per shard pair reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    shiftright,
    struct,
    when,
)

from txnflow.functions.expressions import nested_literal
from txnflow.operators.joins import prepare_lookup
from txnflow.session import new_scratch_path, write_table

MAX_ROUNDS = 10

# Limits the size of the flow matrix collected to the driver.
MAX_SHARDS = 1024

# Minimum node size per fill pass, as a fraction of shard capacity. Large nodes are assigned first
# so that smaller ones can even out the load.
FILL_FRACTIONS = (1 / 8, 1 / 32, 0)


def assign_balanced_shards(
    nodes: DataFrame, links: DataFrame, num_shards: int, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Add a `shard` column. Each shard's size is within roughly its largest node of the mean.

    `nodes` is a table with a unique `node`, its `size`, and a 64-bit hash `rank` used to break all
    ties. `links` holds edges between nodes `a` and `b`. Isolated nodes skip label propagation and
    fill the remaining capacity at the end.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    scratch_dir = new_scratch_path(nodes.sparkSession, "shards")
    total_size, max_size = nodes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    capacity = total_size / num_shards
    both_directions = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = write_table(
        links.where("a != b").selectExpr(both_directions), f"{scratch_dir}/edges"
    )

    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    hash_assignments = nodes.selectExpr(
        "node", "size", "rank", f"int(pmod(rank, {num_shards})) AS shard"
    )
    assignments = write_table(
        hash_assignments.join(degrees, "node"), f"{scratch_dir}/start"
    )
    assignments, loads = _propagate_labels(
        assignments, edges, capacity, num_shards, max_rounds, scratch_dir
    )
    if loads.max() > capacity:
        assignments = with_prefix_sum(assignments, col("size"), ["shard"]).where(
            _midpoint_offset() <= capacity
        )

    assignments = nodes.join(
        prepare_lookup(assignments.select("node", "shard")), "node", "left"
    )
    for fraction in FILL_FRACTIONS:
        if max_size >= fraction * capacity:
            filled = _assign_remaining_nodes(
                assignments, col("size") >= fraction * capacity, capacity, num_shards
            )
            assignments = write_table(filled, f"{scratch_dir}/filled-{fraction}")
    return assignments


def with_prefix_sum(
    df: DataFrame, amount: Column, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` per `keys`, in (`order_by`, `rank`) order.

    Each group is split into blocks by the high bits of `rank`, and blocks are summed independently.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = [*keys, *order_by, "block"]
    blocked_df = df.withColumns(
        {
            "block": shiftright("rank", 62 - num_partitions.bit_length()),
            "amount": amount,
        }
    )
    group_window = Window.partitionBy(*keys or [lit(0)]).orderBy(*order_by, "block")
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum("amount").alias("amount"))
        .select(
            *block_keys,
            (F.sum("amount").over(group_window) - col("amount")).alias("before"),
        )
    )
    running_sum = F.sum("amount").over(
        Window.partitionBy(*block_keys).orderBy("rank", "node")
    )
    return blocked_df.join(block_offsets, block_keys).select(
        *df.columns, (col("before") + running_sum - col("amount")).alias("before")
    )


def compute_move_quotas(flows: np.ndarray, capacity: float) -> np.ndarray:
    """Compute byte quotas per shard pair from proposed `flows` (diagonal: bytes that stay)."""
    exchanged = np.minimum(flows, flows.T)
    net_flows = flows - exchanged
    spare_capacity = np.maximum(capacity - flows.sum(1), 0)
    return exchanged + net_flows * np.minimum(
        1, spare_capacity / np.maximum(net_flows.sum(0), 1)
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    capacity: float,
    num_shards: int,
    max_rounds: int,
    scratch_dir: str,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the final assignments and the bytes per shard."""
    history = []
    for round_num in range(max_rounds + 1):
        proposals = write_table(
            _propose_moves(assignments, edges), f"{scratch_dir}/wishes-{round_num}"
        )
        phase_flows = _sum_bytes_by(
            proposals, leads=2, shard=num_shards, target=num_shards
        )
        flows = phase_flows.sum(0)
        is_stalled = len(history) >= 2 and np.array_equal(flows, history[-2])
        if round_num == max_rounds or is_stalled or flows.trace() == flows.sum():
            break
        history.append(flows)
        # Neighbours moving simultaneously would just swap shards. To prevent this oscillation,
        # alternate between moving neighbourhood leaders and all other nodes.
        phase = round_num % 2
        quotas = compute_move_quotas(
            phase_flows[phase] + np.diag(phase_flows[1 - phase].sum(1)), capacity
        )
        assignments = write_table(
            _apply_moves(proposals, bool(phase), quotas),
            f"{scratch_dir}/round-{round_num}",
        )
    return assignments, flows.sum(1)


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `target` shard, edge `gain` and `leads` flag (outranks all neighbours)."""
    priority = struct("degree", "rank", "node")
    neighbours = assignments.select(
        col("node").alias("other"), "shard", priority.alias("standing")
    )
    votes = (
        edges.join(neighbours, "other")
        .groupBy("node", "shard")
        .agg(count("*").alias("votes"), F.max("standing").alias("standing"))
        .groupBy("node")
        .agg(
            map_from_entries(collect_list(struct("shard", "votes"))).alias("votes"),
            F.max(struct("votes", "standing", "shard")).alias("best"),
            F.max("standing").alias("highest"),
        )
    )
    gain = col("best.votes") - coalesce(col("votes")[col("shard")], lit(0))
    return assignments.join(votes, "node").select(
        *assignments.columns,
        when(gain > 0, col("best.shard")).otherwise(col("shard")).alias("target"),
        gain.alias("gain"),
        (priority > col("highest")).alias("leads"),
    )


def _apply_moves(
    proposals: DataFrame, move_leaders: bool, quotas: np.ndarray
) -> DataFrame:
    is_candidate = (col("gain") > 0) & (col("leads") == move_leaders)
    candidates = proposals.where(is_candidate).withColumn("loss", -col("gain"))
    quota = nested_literal(quotas.tolist(), "array<array<double>>")[col("shard")][
        col("target")
    ]
    updated = with_prefix_sum(
        candidates, col("size"), ["shard", "target"], ["loss"]
    ).withColumn(
        "shard",
        when(_midpoint_offset() <= quota, col("target")).otherwise(col("shard")),
    )
    columns = "node", "size", "rank", "shard", "degree"
    return (
        proposals.where(~is_candidate).select(*columns).union(updated.select(*columns))
    )


def _assign_remaining_nodes(
    nodes: DataFrame, condition: Column, capacity: float, num_shards: int
) -> DataFrame:
    """Distribute unassigned nodes matching `condition` in proportion to spare shard capacity."""
    needs_shard = col("shard").isNull() & condition
    included_nodes = nodes.where(col("shard").isNotNull() | condition).fillna(
        {"shard": num_shards}
    )
    *loads, unassigned_bytes = _sum_bytes_by(included_nodes, shard=num_shards + 1)
    spare_capacity = np.maximum(capacity - np.array(loads), 0)
    bounds = (
        np.cumsum(spare_capacity)[:-1] * unassigned_bytes / max(spare_capacity.sum(), 1)
    )
    lower_bounds = F.filter(
        nested_literal(bounds.tolist(), "array<double>"),
        lambda bound: bound <= _midpoint_offset(),
    )
    with_offsets = with_prefix_sum(nodes.where(needs_shard), col("size"), [])
    return nodes.where(~needs_shard).union(
        with_offsets.withColumn("shard", F.size(lower_bounds)).drop("before")
    )


def _sum_bytes_by(df: DataFrame, **dimensions: int) -> np.ndarray:
    """Sum `size` into an array with one axis per named column, indexed by its zero-based values."""
    sums = np.zeros(tuple(dimensions.values()))
    for *index, size in df.groupBy(*dimensions).sum("size").collect():
        sums[tuple(map(int, index))] = size
    return sums


def _midpoint_offset() -> Column:
    return col("before") + col("size") / 2
