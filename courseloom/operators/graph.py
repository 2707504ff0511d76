"""Graph algorithms on edge tables with the numeric columns src and dst.

Messages are aggregated map-side before the shuffle, so high-degree nodes do not cause skew. State
is checkpointed to a scratch table every few steps, which keeps query plans short and limits
recomputation after an executor failure to those steps.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseloom.operators.joins import skew_join
from courseloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

STEPS_PER_PASS = 5

_PASSES_PER_MERGE = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan, preserving any other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by a member node.

    Each pass contracts every node into the node with the minimum hash within a few hops. This
    shrinks any graph by a constant factor, so even a long chain takes only a few passes.
    """
    mappings = []
    adjacency = materialize(
        _with_self_loops(symmetrize_edges(edges.select("src", "dst"))), "links"
    )
    for seed in count():
        roots = materialize(_find_local_roots(adjacency, seed), "merges")
        mappings.append(roots)
        for endpoint in ("src", "dst"):
            with_roots = skew_join(
                adjacency, roots.withColumnRenamed("node", endpoint), endpoint
            )
            adjacency = with_roots.withColumn(endpoint, F.col("component")).drop(
                "component"
            )
        adjacency, num_edges = materialize_with_count(
            _with_self_loops(adjacency.filter("src != dst")), "links"
        )
        if not num_edges:
            break

    components = mappings.pop()
    while mappings:
        final_mapping = components.toDF("component", "final")
        joined = skew_join(mappings.pop(), final_mapping, "component", "left")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return materialize(components, "components")


def _find_local_roots(adjacency: DataFrame, seed: int) -> DataFrame:
    min_hash_root = F.min_by("component", F.xxhash64("component", F.lit(seed))).alias(
        "component"
    )
    roots = adjacency.toDF("component", "node").groupBy("node").agg(min_hash_root)
    for _ in range(STEPS_PER_PASS - 1):
        messages = skew_join(adjacency, roots.withColumnRenamed("node", "src"), "src")
        roots = messages.groupBy(F.col("dst").alias("node")).agg(min_hash_root)
    return roots


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, label_agg: Callable[[Column], Column]
) -> DataFrame:
    """Run a multi-source breadth-first search from `seeds` (node, label) with no depth limit.

    Returns node, label and hops for every reachable node. Each node's label is computed by applying
    `label_agg` to the labels that reach it first, and never changes afterwards.
    """
    adjacency = materialize(_with_self_loops(edges), "links")
    visited = frontier = materialize(
        seeds.selectExpr("node", "label", "0L AS hops"), "frontier"
    )
    for pass_number in count(1):
        depth = pass_number * STEPS_PER_PASS
        state = frontier
        for hops in range(depth - STEPS_PER_PASS, depth):
            state = _expand_frontier(state, adjacency, hops, label_agg)
        new_nodes, max_hops = materialize_with_metric(
            state.join(visited, "node", "left_anti"), "frontier", F.max("hops")
        )
        visited = visited.unionByName(new_nodes)
        if max_hops != depth:
            return visited
        frontier = new_nodes.filter(F.col("hops") == depth)
        if pass_number % _PASSES_PER_MERGE == 0:
            visited = materialize(visited, "reached")


def _expand_frontier(
    state: DataFrame,
    adjacency: DataFrame,
    hops: int,
    label_agg: Callable[[Column], Column],
) -> DataFrame:
    """Add the nodes one hop beyond the frontier to `state`. Self-loops preserve existing nodes."""
    existing_label = F.expr("max(IF(src = dst, label, NULL))")
    return (
        skew_join(adjacency, state.withColumnRenamed("node", "src"), "src")
        .filter(f"src = dst OR hops = {hops}")
        .groupBy(F.col("dst").alias("node"))
        .agg(
            F.coalesce(existing_label, label_agg(F.col("label"))).alias("label"),
            F.expr("min(IF(src = dst, hops, hops + 1)) AS hops"),
        )
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add self-loops and deduplicate edges, so that one join both retains and propagates values."""
    return edges.selectExpr(
        "stack(3, src, dst, src, src, dst, dst) AS (src, dst)"
    ).distinct()


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `rank` of every `node`. Edges must be distinct and contain no self-loops.

    In each iteration, rank mass that does not flow along an edge is redistributed uniformly.
    Collecting this teleport term would cost one job per iteration. Instead, one unit of mass per
    node is propagated, and ranks are computed as a weighted sum of the resulting flows once all
    teleport terms are known.
    """
    out_degrees = edges.groupBy("src").count()
    transitions = skew_join(edges, out_degrees, "src").selectExpr(
        "src", "dst", f"{damping}D / count AS part"
    )
    adjacency, num_nodes = materialize_with_metric(
        transitions.union(nodes.selectExpr("node", "node", "0")),
        "links",
        F.expr("count_if(src = dst)"),
    )
    state = nodes.selectExpr("node", "1D AS flow0")
    flow_totals = [num_nodes]
    checkpoints = []
    for completed in range(0, iterations if num_nodes else 0, STEPS_PER_PASS):
        for _ in range(min(STEPS_PER_PASS, iterations - completed)):
            state = _propagate_rank(state, adjacency)
        flow_cols = state.columns[2:]
        state, pass_totals = materialize_with_metric(
            state, "flows", F.array(*map(F.sum, flow_cols))
        )
        flow_totals += pass_totals
        checkpoints.append((state, flow_cols))
        state = state.selectExpr("node", f"{flow_cols[-1]} AS flow0")

    teleport_terms = iter(_compute_teleport_terms(flow_totals))
    contributions = nodes.select("node", F.lit(next(teleport_terms)).alias("rank"))
    for state, flow_cols in checkpoints:
        contributions = contributions.union(
            state.select(
                "node", sum(F.col(name) * next(teleport_terms) for name in flow_cols)
            )
        )
    return contributions.groupBy("node").agg(F.sum("rank").alias("rank"))


def _propagate_rank(state: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Append a column with each node's next-step inflow. Self-loops preserve earlier columns."""
    flow_cols = state.columns[1:]
    passthrough_exprs = [
        f"sum(IF(src = dst, {name}, 0)) AS {name}" for name in flow_cols
    ]
    return (
        skew_join(adjacency, state.withColumnRenamed("node", "src"), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(
            *map(
                F.expr,
                [
                    *passthrough_exprs,
                    f"sum({flow_cols[-1]} * part) AS flow{len(flow_cols)}",
                ],
            )
        )
    )


def _compute_teleport_terms(flow_totals: list[float]) -> list[float]:
    """Compute the per-node teleport terms that make the ranks sum to 1 in each iteration.

    `flow_totals[n]` is the mass remaining after n steps. Term n applies n iterations before the end.
    """
    terms: list[float] = []
    for _ in flow_totals:
        propagated_mass = sum(
            term * total for term, total in zip(terms, flow_totals[1:])
        )
        terms.insert(0, (1 - propagated_mass) / max(flow_totals[0], 1))
    return terms
