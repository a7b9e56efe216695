"""Connected components by randomised contraction.

In each iteration, every partition merges its locally connected nodes under a root chosen by hash.
A node that appears in several partitions links their roots, and those links become the edges of
the next iteration, until no edges remain. The graph shrinks by a constant factor regardless of its
shape, so even a long chain converges in a logarithmic number of iterations. The edges of a
high-degree node are split across tasks like any others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

from shelfworks.operators.joins import skew_join
from shelfworks.sources.scratch import materialize


def group_linked_nodes(
    nodes: DataFrame, links: DataFrame, node: str, via: str
) -> DataFrame:
    """Group the nodes that share a ``via`` value in ``links``, directly or transitively.

    Returns each of the distinct ``nodes`` with ``group_id`` (the minimum node in its group)
    and ``group_size``.
    """
    # Linking each node to the minimum node per value gives the same components as all pairs would.
    hubs = links.groupBy(via).agg(F.min(node).alias("_hub"))
    components = find_connected_components(
        skew_join(links, hubs, via).select(node, "_hub")
    )
    return nodes.join(
        components.withColumnRenamed("node", node), node, "left"
    ).selectExpr(
        *nodes.columns,
        f"coalesce(group_id, {node}) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with two integer columns.

    Returns every ``node`` that has an edge to another node, with ``group_id`` (the minimum node in
    its component) and ``group_size``. If one column tends to hold high-degree nodes, put it second.
    """
    edges = (
        edges.toDF("a", "b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
        .filter("a != b")
    )
    contractions = []
    while not contractions or not edges.isEmpty():
        contracted = materialize(_contract_edges(edges, seed=len(contractions)))
        contractions.append(contracted.select("node", "leader"))
        edges = contracted.selectExpr("explode(other_roots) AS a", "leader AS b")

    labels = contractions.pop().toDF("node", "label")
    for leaders in reversed(contractions):
        labels = skew_join(leaders, labels.toDF("leader", "label"), "leader", "left")
        labels = labels.selectExpr("node", "coalesce(label, leader) AS label")
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(labels, groups, "label").select("node", "group_id", "group_size")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's root per partition; return one as ``leader``, the rest as ``other_roots``."""

    def find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [np.stack(batch.columns) for batch in batches]
        if not arrays:
            return
        endpoints, hashes = np.hstack(arrays).reshape(2, -1)
        # The hash is one-to-one, so this gives each node a unique index in hash order.
        _, first_indices, edge_roots = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        edge_roots = edge_roots.reshape(2, -1)
        root = np.arange(len(first_indices))
        while (edge_roots[0] != edge_roots[1]).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edge_roots = root[edge_roots]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return (
        edges.hint("rebalance", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS draw_a", f"xxhash64({seed}, b) AS draw_b"
        )
        .mapInArrow(find_local_roots, "node bigint, root bigint")
        .groupBy("node")
        .agg(
            expr(f"min_by(root, xxhash64({seed}, root))").alias("leader"),
            collect_set("root").alias("roots"),
        )
        .selectExpr("node", "leader", "array_remove(roots, leader) AS other_roots")
    )
