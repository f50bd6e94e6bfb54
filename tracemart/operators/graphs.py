"""Graph algorithms implemented as iterative joins and aggregations.

A graph is a materialized table of distinct ``source`` and ``target`` pairs. Each iteration propagates values
along the edges for a few hops and materializes the result, so query plans stay short and losing an executor
recomputes at most part of one iteration. No step collects a node's neighbors or a component into a single
task, and none of the loops has a depth limit.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.operators.joins import skew_join
from tracemart.operators.reshaping import union_all
from tracemart.sources.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)

_HOPS_PER_ITERATION = 4

# Iteration results are compacted into one materialized table once this many have accumulated.
_MERGE_EVERY = 16


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.selectExpr("target AS source", "source AS target")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where("source != target")


def _materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, counting only rows matching ``condition`` if given."""
    result_df, metrics = materialize_measured(
        df, size=F.count("*") if condition is None else F.count_if(condition)
    )
    return result_df, metrics["size"]


def _append_and_compact(dfs: list[DataFrame], df: DataFrame) -> list[DataFrame]:
    """Return ``dfs`` plus ``df``, compacted into one table at ``_MERGE_EVERY`` entries to keep the plan short."""
    dfs = [*dfs, df]
    return dfs if len(dfs) < _MERGE_EVERY else [materialize(union_all(dfs))]


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return the one-hop transitions per ``node``: outgoing edges of ``length`` 1 and a self-loop of length 0."""
    outgoing = _drop_self_loops(edges).selectExpr(
        "source AS node", "target", "1 AS length"
    )
    return outgoing.union(
        _nodes(edges).selectExpr("node", "node AS target", "0 AS length")
    )


def _propagate_values(
    values: DataFrame,
    transitions: DataFrame,
    agg_expr: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Propagate each node's ``value`` for one iteration, reducing with ``agg_expr`` per node and keys at each hop."""
    join_keys = [name for name in values.columns if name in transitions.columns]
    for _ in range(_HOPS_PER_ITERATION):
        messages = skew_join(values, transitions, join_keys, "inner")
        values = messages.groupBy(F.col("target").alias("node"), *keys).agg(
            agg_expr.alias("value")
        )
    return values


def _breadth_first_search(
    edges: DataFrame,
    seeds: DataFrame,
    agg_expr: Column,
    hops: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Run BFS from the seeds, keeping the first visit per node and keys. Only the frontier is expanded."""
    transitions = materialize(_build_transitions(edges))
    frontier, visited = seeds, []
    for distance in count(_HOPS_PER_ITERATION, _HOPS_PER_ITERATION):
        reached = _propagate_values(frontier, transitions, agg_expr, keys)
        if visited:
            reached = reached.join(union_all(visited), ["node", *keys], "left_anti")
        discovered, frontier_size = _materialize_and_count(reached, hops == distance)
        frontier = discovered.where(hops == distance)
        visited = _append_and_compact(visited, discovered)
        if not frontier_size:
            break
    # Add the seeds back, since the first hop drops any that are not in the graph.
    return union_all([seeds, union_all(visited).where(hops > 0)])


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node``, ``origin`` and minimum ``hops`` from each origin to every reachable node, including itself."""
    seeds = origins.distinct().selectExpr("node", "node AS origin", "0L AS value")
    hops = F.col("value")
    min_hops = F.min(hops + F.col("length"))
    return _breadth_first_search(
        edges, seeds, min_hops, hops, ["origin"]
    ).withColumnRenamed("value", "hops")


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and ``hops``. Ties go to the lowest origin."""
    seeds = materialize(
        origins.distinct().selectExpr(
            "node", "struct(0L AS hops, node AS origin) AS value"
        )
    )
    hops = F.col("value.hops")
    nearest = F.min(F.struct((hops + F.col("length")).alias("hops"), "value.origin"))
    return _breadth_first_search(edges, seeds, nearest, hops, []).select(
        "node", "value.origin", hops
    )


def longest_path_depths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``parent_count`` and ``depth``, the length of the longest path ending at it.

    Depth is null for nodes on or downstream of a cycle. Self-loops are ignored. After n hops, a node's
    value is min(depth, n). Nodes with a value below n are resolved and leave the active set. If an
    iteration resolves no nodes, the remaining ones can never be resolved.
    """
    transitions = materialize(_build_transitions(edges))
    depth = F.col("value")
    active = transitions.where("length = 0").selectExpr("node", "0L AS value")
    resolved = []
    for hops in count(_HOPS_PER_ITERATION, _HOPS_PER_ITERATION):
        propagated = _propagate_values(
            active, transitions, F.max(depth + F.col("length"))
        )
        depths, metrics = materialize_measured(
            propagated, unsettled=F.count_if(depth == hops)
        )
        active = depths.where(depth == hops)
        resolved = _append_and_compact(resolved, depths.where(depth < hops))
        if metrics["unsettled"] in (0, metrics["row_count"]):
            break
    parent_counts = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("length").alias("parent_count")
    )
    return parent_counts.join(union_all(resolved).toDF("node", "depth"), "node", "left")


def _label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label`` from (node, label) rows, dropping edges with an unlabeled endpoint."""
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint, "inner"
        )
    return edges


def _assign_group_ids(labels: DataFrame) -> DataFrame:
    """Convert (node, label) rows to ``node``, ``group`` (the lowest node with that label) and ``group_size``."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return skew_join(labels, groups, "label", "inner").drop("label")


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    for seed in count():
        transitions = materialize(_build_transitions(edges.union(reverse_edges(edges))))
        initial_labels = transitions.where("length = 0").selectExpr(
            "node", "node AS value"
        )
        mappings.append(
            materialize(
                _propagate_values(
                    initial_labels,
                    transitions,
                    F.min_by("value", F.xxhash64(F.lit(seed), "value")),
                )
            )
        )
        contracted = _label_endpoints(edges, mappings[-1]).selectExpr(
            "source_label AS source", "target_label AS target"
        )
        edges, edge_count = _materialize_and_count(
            _drop_self_loops(contracted).distinct()
        )
        if not edge_count:
            break
    labels = mappings.pop().toDF("node", "label")
    for mapping in reversed(mappings):
        joined = skew_join(mapping, labels.toDF("value", "label"), "value")
        labels = joined.select("node", F.coalesce("label", "value").alias("label"))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the lowest node in its weakly connected component as ``group``, and ``group_size``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the nearby node with
    the lowest hash. The graph shrinks by a constant fraction each time, so even a long chain takes only a
    logarithmic number of iterations.
    """
    return _assign_group_ids(
        materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))
    )


def _filter_edges_after_long_path(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the candidate edges preceded by a path of ``_HOPS_PER_ITERATION`` edges."""
    last_edges = edges
    for next_edges in [*[edges] * (_HOPS_PER_ITERATION - 1), candidates]:
        last_edges = skew_join(
            next_edges,
            last_edges.selectExpr("target AS source").distinct(),
            "source",
            "left_semi",
        )
    return last_edges


def _trim_to_cyclic_core(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune edges near the start or end of all their paths until only those on or between cycles remain."""
    edge_count = None
    while True:
        previous_count = edge_count
        forward_trimmed = _filter_edges_after_long_path(edges, edges)
        edges, edge_count = _materialize_and_count(
            reverse_edges(
                _filter_edges_after_long_path(
                    reverse_edges(forward_trimmed), reverse_edges(edges)
                )
            )
        )
        if edge_count in (0, previous_count):
            return edges, edge_count


def _min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return the lowest ``ancestor`` and ``descendant`` of each ``node``, counting the node itself as both."""
    directions = ((True, edges), (False, reverse_edges(edges)))
    transitions = materialize(
        union_all(
            _build_transitions(graph).withColumn("forward", F.lit(forward))
            for forward, graph in directions
        )
    )
    label = F.col("value.label")
    hops = F.col("value.hops")
    min_label = F.min(F.struct(label, (hops + F.col("length")).alias("hops")))
    labels = transitions.where("length = 0").selectExpr(
        "node", "forward", "struct(node AS label, 0 AS hops) AS value"
    )
    # Propagation has converged once no label is updated on the last hop of an iteration.
    for distance in count(_HOPS_PER_ITERATION, _HOPS_PER_ITERATION):
        labels, frontier_size = _materialize_and_count(
            _propagate_values(labels, transitions, min_label, ["forward"]),
            hops == distance,
        )
        if not frontier_size:
            break
    return labels.groupBy("node").agg(
        F.min(F.when(F.col("forward"), label)).alias("ancestor"),
        F.min(F.when(~F.col("forward"), label)).alias("descendant"),
    )


def _label_cycles(edges: DataFrame) -> DataFrame:
    edges, edge_count = _trim_to_cyclic_core(_drop_self_loops(edges))
    components = [edges.toDF("node", "label").limit(0)]
    while edge_count:
        labels = _min_ancestor_and_descendant(edges)
        is_resolved = F.col("ancestor") == F.col("descendant")
        components = _append_and_compact(
            components,
            labels.where(is_resolved).select("node", F.col("ancestor").alias("label")),
        )
        unresolved = labels.where(~is_resolved).select(
            "node", F.struct("ancestor", "descendant")
        )
        same_label_edges = _label_endpoints(edges, unresolved).where(
            "source_label = target_label"
        )
        edges, edge_count = _materialize_and_count(
            same_label_edges.select("source", "target")
        )
    return union_all(components)


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more nodes.

    Returns each ``node`` with the lowest node in its component as ``group``, and ``group_size``.

    Mutually reachable nodes share their lowest ancestor and lowest descendant. If those two are the
    same node, the component is complete. Otherwise, edges between nodes with different pairs cannot be
    on a cycle and are dropped before the next round.
    """
    labels = materialize_with_cleanup(edges.sparkSession, lambda: _label_cycles(edges))
    return _assign_group_ids(labels).where(F.col("group_size") > 1)
