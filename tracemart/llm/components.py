"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracemart.llm.tables import store
from tracemart.operators.graphs import connected_components

_EDGE_SCHEMA = "source long, target long"


def _find_component_roots(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the minimum node ID in each one's component, using vectorized union-find."""
    nodes, endpoints = np.unique(np.stack([source, target]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((endpoints := parent[endpoints])[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, roots = _find_component_roots(
            edges["source"].to_numpy(), edges["target"].to_numpy()
        )
        yield pa.record_batch({"source": nodes, "target": roots})


def find_connected_components(
    edges: DataFrame, edge_count: int, edges_per_partition: int = 1_000_000
) -> DataFrame:
    """Return each ``doc_id`` in ``edges`` with the minimum ID in its connected component as ``component_id``.

    Each partition contracts its edges into star graphs. If there are multiple partitions, the distributed
    connected components algorithm merges their results.
    """
    num_partitions = max(-(-edge_count // edges_per_partition), 1)
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, _EDGE_SCHEMA
    )
    if num_partitions == 1:
        return star_edges.toDF("doc_id", "component_id")
    return connected_components(store(star_edges.distinct()).rows).selectExpr(
        "node AS doc_id", "group AS component_id"
    )
