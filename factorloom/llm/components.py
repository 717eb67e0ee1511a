"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Tasks first contract bounded batches of edges into stars, which reduces the number of iterations. Each step
aggregates only a node's minimum neighbour and never collects its adjacency list, so node degree is unlimited.
Edges are materialized after each iteration to truncate lineage and tolerate executor loss.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.functions.expressions import alias_exprs
from factorloom.operators.skew import with_group_aggregates
from factorloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame, batch_links: int = 250_000) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum ID, ``root``, given edges as two long columns."""
    input_edges = materialize(edge_list.toDF("a", "b").filter("a != b"))
    coalesced = input_edges.coalesce(input_edges.count() // batch_links + 1)
    edges = materialize(
        coalesced.mapInArrow(
            partial(_contract_edges, batch_links), "node long, other long"
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _contract_edges(
    batch_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
        )
        while edge_buffer.shape[1] > batch_links:
            yield _local_star_edges(edge_buffer[:, :batch_links])
            edge_buffer = edge_buffer[:, batch_links:]
    yield _local_star_edges(edge_buffer)


def _local_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node to the minimum ID in its local component, using hooking and pointer jumping."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"node": ids, "other": ids[roots]}).filter(ids != ids[roots])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID in its neighbourhood."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", lowest="least(node, min(other))"
    )
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "lowest AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], "other", lowest="min(other)"
    )
    return edges_with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*alias_exprs(degree="count(*)", lowest="min(other)"))
    )
    return node_stats.filter("degree > 1 AND lowest < node").isEmpty()
