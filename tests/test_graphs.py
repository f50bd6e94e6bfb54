"""Compare the graph algorithms with brute-force results on one graph that combines many difficult topologies."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from tests.comparison import sort_rows, collect_sorted_rows
from tracemart.operators import graphs
from tracemart.sources.scratch import materialize


def _build_edges():
    rng = random.Random(6)

    def make_nodes(prefix, count):
        return rng.sample([f"{prefix}{index:02}" for index in range(count)], count)

    ring = make_nodes("ring", 11)
    random_nodes = make_nodes("tangle", 40)
    spokes = make_nodes("spoke", 30)
    return {
        *pairwise(make_nodes("chain", 35)),
        *pairwise([*ring, ring[0]]),
        *pairwise([ring[3], "bridge1", "bridge0", "pair1", "pair0", "pair1", "below"]),
        *pairwise(["above", "step0", "step1", "step2", "step3", "step4", "step5"]),
        *[("above", "step5"), ("step2", "step2"), ("alone", "alone")],
        *(
            (spoke, "hub") if index % 2 else ("hub", spoke)
            for index, spoke in enumerate(spokes)
        ),
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(60)),
    }


EDGES = _build_edges()
NODES = sorted({node for edge in EDGES for node in edge})
ORIGINS = [*NODES[::9], "unconnected"]


def distances_from(origin, edges=EDGES):
    distances, frontier = {origin: 0}, [origin]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


DISTANCES = {node: distances_from(node) for node in NODES}
STRONG_COMPONENTS = {
    node: [other for other in DISTANCES[node] if node in DISTANCES[other]]
    for node in NODES
}


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(
        spark.createDataFrame(sorted(EDGES), "source string, target string")
    )


@pytest.fixture(scope="module")
def origins(spark):
    return spark.createDataFrame([(node,) for node in ORIGINS * 2], "node string")


def test_shortest_paths(edges, origins):
    expected = [
        (node, origin, hops)
        for origin in ORIGINS
        for node, hops in distances_from(origin).items()
    ]
    assert collect_sorted_rows(graphs.shortest_paths(edges, origins)) == sort_rows(
        expected
    )


def test_nearest_origins(edges, origins):
    candidates_by_node = defaultdict(list)
    for origin in ORIGINS:
        for node, hops in distances_from(origin).items():
            candidates_by_node[node].append((hops, origin))
    expected = [
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    ]
    assert collect_sorted_rows(
        graphs.nearest_origins(edges, origins), "node", "hops", "origin"
    ) == sort_rows(expected)


def test_longest_path_depths(edges, monkeypatch):
    monkeypatch.setattr(graphs, "_MERGE_EVERY", 3)
    parents = {
        node: [source for source, target in EDGES if target == node != source]
        for node in NODES
    }
    reachable_from_cycle = {
        target
        for node in NODES
        if len(STRONG_COMPONENTS[node]) > 1
        for target in DISTANCES[node]
    }

    @cache
    def depth(node):
        return (
            None
            if node in reachable_from_cycle
            else max((depth(parent) + 1 for parent in parents[node]), default=0)
        )

    assert collect_sorted_rows(graphs.longest_path_depths(edges)) == [
        (node, len(parents[node]), depth(node)) for node in NODES
    ]


def test_connected_components(edges):
    undirected_edges = EDGES | {(target, source) for source, target in EDGES}
    components = {node: distances_from(node, undirected_edges) for node in NODES}
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert collect_sorted_rows(graphs.connected_components(edges)) == expected


def test_cycle_groups(edges):
    expected = [
        (node, min(members), len(members))
        for node, members in STRONG_COMPONENTS.items()
        if len(members) > 1
    ]
    assert collect_sorted_rows(graphs.cycle_groups(edges)) == expected
